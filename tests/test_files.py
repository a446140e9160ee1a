"""Readers of raw text files: line numbers across blocks, odd lines and malformed ids."""

import pytest

from tessera.sources.files import read_catalogue_lines, read_class_corpus, read_numbered_lines


def test_line_numbers_across_blocks(spark, tmp_path):
    texts = {"a b+c.txt": "".join(f"line {i}\r\n" if i % 7 else "\n" for i in range(5000)), "short.txt": "x\ny", "blank.txt": "\n", "none.txt": ""}
    folder = tmp_path / "corpus" / "ham"
    folder.mkdir(parents=True)
    for name, text in texts.items():
        (folder / name).write_bytes(text.encode())
    want = {(name, i, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n"), 1) if text}
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        assert set(map(tuple, read_numbered_lines(spark, str(folder)).collect())) == want
        corpus = read_class_corpus(spark, str(tmp_path / "corpus")).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert {tuple(r) for r in corpus} == {(f"corpus/ham/{name}", i, line) for name, i, line in want}


def test_catalogue_lines(spark, tmp_path):
    (tmp_path / "items").write_bytes('1|Été "quoted" (1990)|01-Jan-1990||x\n2||rest\n\n3\n4| padded \n'.encode("latin-1"))
    rows = read_catalogue_lines(spark, str(tmp_path / "items"), encoding="ISO-8859-1").collect()
    assert {tuple(r) for r in rows} == {(1, 'Été "quoted" (1990)'), (2, ""), (3, None), (4, " padded ")}
    (tmp_path / "bad").write_text("1|fine\nx2|wrong id\n")
    with pytest.raises(Exception, match="whole number first: x2"):
        read_catalogue_lines(spark, str(tmp_path / "bad")).collect()
