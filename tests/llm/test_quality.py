"""Text statistics against plain Python, and rejection of planted outliers."""

import random
import re

from tessera.llm.quality import judge_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    hit = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(hit))


def test_statistics_and_verdicts(spark):
    rng = random.Random(3)
    say = lambda n: "".join(rng.choice(["ab", "çé", "#x", "ddd", "e", "f|", "𝔘"]) + rng.choice([" ", "\n", "\t", "  "]) for _ in range(n))
    texts = [None, "", " \n ", "one", " a b ", "x " * 60, "same line\nsame line\n same line", say(5000)]
    texts += [say(rng.choice([7, 8, 9, 40, 200])) for _ in range(40)] + [(t := say(30)) + t + say(20), t]
    rows = [(i, t, None if i % 7 == 0 else "xx", "s", 1) for i, t in enumerate(texts + texts[:2])]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")).collect()
    assert len(got) == len(rows)
    for r in got:
        want = expected(rows[r.doc_id][1])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert r.kept is not None and not (r.base_failed and r.kept)


def test_outliers_go_and_usual_documents_stay(spark):
    rng = random.Random(4)
    usual = [" ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(60, 400))) for _ in range(300)]
    odd = [" ".join(rng.choice("abc") * 60 + "###" + str(i) for i in range(100)) for _ in range(60)]
    rows = [(i, t, "en", "s") for i, t in enumerate(usual + odd)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id for r in got.where("kept").collect()}
    assert not kept & set(range(300, 360)) and len(kept) >= 297


def test_one_odd_statistic_is_enough_in_a_long_text(spark):
    rng = random.Random(5)
    say = lambda n: ["".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n)]
    usual = [" ".join(say(rng.randint(60, 900))) for _ in range(300)]
    repeating = [" ".join(say(300) + (p := say(50)) + say(100) + p) for _ in range(5)]
    drawn = [" ".join(w + " |" * (i % 3 == 0) for i, w in enumerate(say(400))) for _ in range(5)]
    echoing = [" ".join((p := say(9)) + say(200) + p) for _ in range(5)]
    rows = [(i, t, "en", "s") for i, t in enumerate(usual + repeating + drawn + echoing)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in got)
    kept = {r.doc_id for r in got if r.kept}
    assert not kept & set(range(300, 310)) and set(range(310, 315)) <= kept and len(kept) >= 302


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], "doc_id long, text string, lang string, source string")).count() == 0
