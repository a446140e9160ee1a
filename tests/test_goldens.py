"""Hand-derived expected values for small inputs built inside the tests."""

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import bayes, recommend, tree


def _corpus(spark):
    ham = ["退订", "订阅", "转发", "转发", "取消", "显示", "复制", "确认", "确认"]
    spam = ["退订"] * 4 + ["订阅"] * 3 + ["转发", "取消", "取消", "显示", "显示", "复制", "DM"]
    ham += ["pad"] * (64 - len(ham))
    spam += ["pad"] * (48 - len(spam))
    rows, doc = [], 0
    for cls, toks in (("ham", ham), ("spam", spam)):
        for i in range(0, len(toks), 8):
            doc += 1
            rows.append((doc, f"corpus/{cls}/mail.txt", i // 8 + 1, " ".join(toks[i:i + 8])))
    return bayes.labelled_lines(spark.createDataFrame(rows, "doc_id long, source_file string, line_no long, text string"))


def test_naive_bayes_scores_in_both_prior_modes(spark):
    lines = _corpus(spark)
    msgs = spark.createDataFrame([(1, "退订 订阅 转发 取消 消息 显示 复制 DM"), (2, "确认")], "msg_id long, text string")
    got = {r.msg_id: r for r in bayes.classify(lines, msgs, "msg_id").collect()}
    demo, one = got[1], got[2]
    assert demo.ham_multiply == pytest.approx(-16.942275, abs=1e-6)
    assert demo.spam_multiply == pytest.approx(-10.684464, abs=1e-6)
    assert demo.ham_log_add == pytest.approx(-30.208597, abs=1e-6)
    assert demo.spam_log_add == pytest.approx(-25.777713, abs=1e-6)
    assert (demo.label_log_add, demo.label_multiply) == ("spam", "spam")
    assert one.ham_log_add == pytest.approx(-3.635391, abs=1e-6)
    assert one.spam_multiply == pytest.approx(-1.667923, abs=1e-6)
    assert (one.label_log_add, one.label_multiply) == ("ham", "spam")
    lik = {(r.msg_id, r["class"]): r.log_likelihood
           for r in bayes.log_likelihood(msgs, bayes.class_term_counts(lines), bayes.class_totals(lines)).collect()}
    assert lik[(1, "ham")] == pytest.approx(math.log(96 / 72 ** 8), abs=1e-9)
    assert lik[(1, "spam")] == pytest.approx(math.log(1440 / 56 ** 8), abs=1e-9)


def test_message_scores_do_not_depend_on_the_batch(spark):
    lines = _corpus(spark)
    both = spark.createDataFrame([(1, "退订 DM"), (2, "确认 确认 pad")], "msg_id long, text string")
    alone = spark.createDataFrame([(1, "退订 DM")], "msg_id long, text string")
    a = bayes.classify(lines, both, "msg_id").filter("msg_id = 1").first()
    b = bayes.classify(lines, alone, "msg_id").first()
    assert a == b


def test_tokens_keep_empty_tokens_and_null_text_has_none(spark):
    msgs = spark.createDataFrame([(1, " a  b\r"), (2, ""), (3, None), (4, "\t \n")], "msg_id long, text string")
    terms = {(r.msg_id, r.token): (r.q, r.n_tokens) for r in bayes.message_terms(msgs, "msg_id").collect()}
    assert terms == {(1, "a"): (1, 3), (1, ""): (1, 3), (1, "b"): (1, 3), (2, ""): (1, 1), (4, ""): (1, 1)}
    lines = _corpus(spark)
    lik = bayes.log_likelihood(msgs, bayes.class_term_counts(lines), bayes.class_totals(lines))
    assert {r.log_likelihood for r in lik.filter("msg_id = 3").collect()} == {0.0}


def _seven_rows(spark):
    rows = [("1111", "yes"), ("0110", "yes"), ("1001", "yes"), ("1100", "yes"),
            ("0011", "no"), ("0101", "no"), ("0100", "no")]
    return spark.createDataFrame([tuple(int(c) for c in f) + (lab,) for f, lab in rows],
                                 "House int, Married int, CivilMan int, Car int, label string")


def test_information_gain_at_the_root(spark):
    feats = ["House", "Married", "CivilMan", "Car"]
    gains = {r.feature: r for r in tree.feature_gains(tree.profiles(_seven_rows(spark), feats), feats).collect()}
    assert gains["House"].base_entropy == pytest.approx(0.985228, abs=1e-6)
    for f, g in {"House": 0.521641, "Married": 0.005978, "CivilMan": 0.020244, "Car": 0.020244}.items():
        assert gains[f].gain == pytest.approx(g, abs=1e-6)
    best = tree.best_feature(tree.feature_gains(tree.profiles(_seven_rows(spark), feats), feats)).first()
    assert best.feature == "House"


def test_id3_on_seven_rows(spark):
    grown = tree.grow(_seven_rows(spark), ["House", "Married", "CivilMan", "Car"])
    nodes = grown.collect()
    by_path = {tuple((p.feature, p.value) for p in n.path): n for n in nodes}
    assert by_path[()].split_feature == "House"
    assert by_path[(("House", "0"),)].split_feature == "CivilMan"
    assert by_path[(("House", "0"),)].gain == pytest.approx(0.311278, abs=1e-6)
    assert by_path[(("House", "0"), ("CivilMan", "1"))].split_feature == "Married"
    leaves = {k: (n.prediction, n.n_rows) for k, n in by_path.items() if n.split_feature is None}
    assert leaves == {(("House", "1"),): ("yes", 3), (("House", "0"), ("CivilMan", "0")): ("no", 2),
                      (("House", "0"), ("CivilMan", "1"), ("Married", "0")): ("no", 1),
                      (("House", "0"), ("CivilMan", "1"), ("Married", "1")): ("yes", 1)}
    s = tree.summary(grown).first()
    assert (s.n_nodes, s.n_leaves, s.depth) == (7, 4, 3)


def test_xor_gives_a_single_leaf(spark):
    rows = spark.createDataFrame([(0, 0, "no"), (0, 1, "yes"), (1, 0, "yes"), (1, 1, "no")], "a int, b int, label string")
    grown = tree.grow(rows, ["a", "b"])
    nodes = grown.collect()
    assert len(nodes) == 1 and nodes[0].split_feature is None and nodes[0].prediction == "no"
    s = tree.summary(grown).first()
    assert (s.n_leaves, s.depth) == (1, 0)


def test_centred_cosine_cases(spark):
    items = spark.createDataFrame([(1, [1.0, 2.0, 3.0]), (2, [11.0, 12.0, 13.0]), (3, [3.0, 2.0, 1.0]),
                                   (4, [1.0, 3.0, 2.0]), (5, [5.0, 5.0, 5.0])], "item_id long, features array<float>")
    anchor = spark.createDataFrame([(1,)], "item_id long")
    got = recommend.similar_items(items, k=10, anchors=anchor, rank=3).orderBy("rank").collect()
    assert [r.item_id for r in got] == [2, 4, 3, 5]
    assert [r.similarity for r in got[:3]] == pytest.approx([1.0, 0.5, -1.0])
    assert got[3].similarity is None
    constant = recommend.similar_items(items, k=10, anchors=spark.createDataFrame([(5,)], "item_id long"), rank=3)
    assert [(r.item_id, r.similarity) for r in constant.orderBy("rank").collect()] == [(1, None), (2, None), (3, None), (4, None)]
