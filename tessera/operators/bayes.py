"""Multinomial naive Bayes over pre-tokenised text, with query-dependent smoothing.

The model is a table of raw counts, ``n(c, w)`` occurrences of token ``w`` in class ``c`` and
``N(c)`` tokens in class ``c``, plus class priors. A message with token counts ``q(w)`` and
``Q`` tokens is scored per class with

    log p(w | c) = ln((n(c, w) + q(w)) / (N(c) + Q))
    L(c)         = sum over the message's distinct tokens of q(w) * log p(w | c)

so the smoothing depends on the message alone and a message scores the same whether it is
classified by itself or in a batch. Two rules combine L with the prior: ``log_add``
(``L + ln prior``, the Bayes rule in log space) and ``multiply`` (``L * prior``).

Counting is a partial aggregate on ``(class, token)``; scoring joins each message's distinct
tokens to one row of counts per token, broadcast when the vocabulary is small enough and
otherwise salted so that very common tokens are spread over many tasks. Nothing is
collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import n_tokens, tokens
from tessera.operators.joins import join_keyed

PRIOR_MODES = ("log_add", "multiply")


def class_of_source(source_file: str | Column = "source_file") -> Column:
    """The class of a corpus line: the name of the folder holding its file."""
    src = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.element_at(F.split(src, "/"), -2)


def labelled_lines(corpus: DataFrame) -> DataFrame:
    """``doc_id, class, text`` from a ``doc_id, source_file, line_no, text`` corpus table."""
    return corpus.select("doc_id", class_of_source().alias("class"), "text")


def token_occurrences(lines: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per token occurrence: ``id_col, class, pos, token`` (empty tokens kept)."""
    return lines.select(id_col, "class", F.posexplode(tokens("text")).alias("pos", "token"))


def class_term_counts(lines: DataFrame) -> DataFrame:
    """``class, token, n, n_class_tokens`` over labelled lines."""
    occ = lines.select("class", F.explode(tokens("text")).alias("token"))
    counts = occ.groupBy("class", "token").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("class").agg(F.sum("n").alias("n_class_tokens"))
    return counts.join(F.broadcast(totals), "class")


def class_totals(lines: DataFrame) -> DataFrame:
    """``class, n_docs, prior, n_class_tokens`` -- one row per class, tiny by construction."""
    per = lines.groupBy("class").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.sum(n_tokens("text")).cast("long").alias("n_class_tokens"))
    return (per.crossJoin(F.broadcast(per.agg(F.sum("n_docs").alias("_all"))))
            .withColumn("prior", F.col("n_docs") / F.col("_all")).drop("_all"))


def class_priors(lines: DataFrame) -> DataFrame:
    """``class, n_docs, prior`` with prior = share of lines."""
    return class_totals(lines).select("class", "n_docs", "prior")


def message_terms(messages: DataFrame, id_col: str) -> DataFrame:
    """Distinct tokens per message with counts: ``id_col, token, q, n_tokens``.

    Counting is per message first, so a common token contributes one row per message.
    """
    occ = messages.select(id_col, F.explode(tokens("text")).alias("token"))
    q = occ.groupBy(id_col, "token").agg(F.count(F.lit(1)).alias("q"))
    sizes = messages.select(id_col, n_tokens("text").cast("long").alias("n_tokens"))
    return q.join(sizes, id_col)


def _counts_by_token(counts: DataFrame) -> DataFrame:
    """``token, n_by_class map<string, bigint>`` -- one row per token, at most one entry per class."""
    return counts.groupBy("token").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "n"))).alias("n_by_class"))


def term_log_probs(messages: DataFrame, counts: DataFrame, totals: DataFrame,
                   id_col: str = "msg_id") -> DataFrame:
    """``id_col, class, token, q, n, log_prob`` for every distinct token of every message."""
    terms = message_terms(messages, id_col)
    classes = totals.select("class", "n_class_tokens")
    joined = (join_keyed(terms, _counts_by_token(counts), ["token"], "left")
              .crossJoin(F.broadcast(classes)))
    n = F.coalesce(F.try_element_at("n_by_class", F.col("class")), F.lit(0)).cast("long")
    return joined.select(
        id_col, "class", "token", "q", n.alias("n"),
        F.log((n + F.col("q")) / (F.col("n_class_tokens") + F.col("n_tokens"))).alias("log_prob"))


def log_likelihood(messages: DataFrame, counts: DataFrame, totals: DataFrame,
                   id_col: str = "msg_id") -> DataFrame:
    """``id_col, class, n_tokens, log_likelihood``; messages without tokens score 0."""
    probs = term_log_probs(messages, counts, totals, id_col)
    sums = probs.groupBy(id_col, "class").agg(F.sum(F.col("q") * F.col("log_prob")).alias("_l"))
    base = (messages.select(id_col, n_tokens("text").cast("long").alias("n_tokens"))
            .crossJoin(F.broadcast(totals.select("class"))))
    return (base.join(sums, [id_col, "class"], "left")
            .select(id_col, "class", "n_tokens", F.coalesce("_l", F.lit(0.0)).alias("log_likelihood")))


def scores(likelihood: DataFrame, totals: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """Adds ``log_add`` = L + ln prior and ``multiply`` = L * prior per message and class."""
    return (likelihood.join(F.broadcast(totals.select("class", "prior")), "class")
            .withColumn("log_add", F.col("log_likelihood") + F.log("prior"))
            .withColumn("multiply", F.col("log_likelihood") * F.col("prior")))


def choose(scored: DataFrame, id_col: str, mode: str) -> DataFrame:
    """``id_col, label``: the class with the highest score in ``mode``; the first class
    (ascending name) wins a tie."""
    if mode not in PRIOR_MODES:
        raise ValueError(f"mode must be one of {PRIOR_MODES}")
    best = scored.groupBy(id_col).agg(
        F.min_by("class", F.struct(-F.col(mode), F.col("class"))).alias("label"))
    return best


def classify(lines: DataFrame, messages: DataFrame, id_col: str = "msg_id",
             class_names: tuple[str, str] = ("ham", "spam")) -> DataFrame:
    """Scores in both prior modes and the chosen labels, one row per message.

    Returns ``id_col``, ``<class>_log_add`` for each class, ``<class>_multiply`` for each
    class, then ``label_log_add`` and ``label_multiply``.
    """
    return classify_with(class_term_counts(lines), class_totals(lines), messages, id_col, class_names)


def classify_with(counts: DataFrame, totals: DataFrame, messages: DataFrame, id_col: str = "msg_id",
                  class_names: tuple[str, str] = ("ham", "spam")) -> DataFrame:
    """:func:`classify` with a model already counted (``class_term_counts``, ``class_totals``)."""
    scored = scores(log_likelihood(messages, counts, totals, id_col), totals, id_col)
    aggs = []
    for mode in PRIOR_MODES:
        for c in class_names:
            aggs.append(F.max(F.when(F.col("class") == c, F.col(mode))).alias(f"{c}_{mode}"))
    for mode in PRIOR_MODES:
        aggs.append(F.min_by("class", F.struct(-F.col(mode), F.col("class"))).alias(f"label_{mode}"))
    return scored.groupBy(id_col).agg(*aggs)
