"""Spam-filter jobs: the labelled message corpus, the inbox, and the two-class token model.

The corpus is one pre-tokenised message per line; the folder of a line's file is its class
(``corpus/ham/...`` or ``corpus/spam/...``). Inbox messages are scored against counts from
every corpus line (blank and repeated lines included), with smoothing that depends on the
message alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import n_tokens, tokens
from tessera.operators import bayes
from tessera.plans.common import Tables, job_output

LATE_AFTER_SECONDS = 3600
HOLDOUT_MODULUS = 10


def _lines(t: Tables) -> DataFrame:
    return bayes.labelled_lines(t.mail_corpus)


def _messages(t: Tables) -> DataFrame:
    """Distinct inbox messages (a redelivery is an identical row with the same msg_id)."""
    return t.inbox.dropDuplicates(["msg_id"])


def mail_corpus_tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence of the corpus with its class and position."""
    return bayes.token_occurrences(_lines(Tables(spark, tables_dir)))


def class_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of corpus lines in each class."""
    return bayes.class_priors(_lines(Tables(spark, tables_dir)))


def class_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every token per class, with the class's total token count."""
    return bayes.class_term_counts(_lines(Tables(spark, tables_dir)))


def class_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tokens of each class united with the tokens of the inbox messages."""
    t = Tables(spark, tables_dir)
    lines = _lines(t)
    corpus = (lines.select("class", F.explode(tokens("text")).alias("token")).distinct()
              .select("class", "token", F.lit(True).alias("in_class"), F.lit(False).alias("in_inbox")))
    classes = lines.select("class").distinct()
    inbox = (t.inbox.select(F.explode(tokens("text")).alias("token")).distinct()
             .crossJoin(F.broadcast(classes))
             .select("class", "token", F.lit(False).alias("in_class"), F.lit(True).alias("in_inbox")))
    return (corpus.unionByName(inbox).groupBy("class", "token")
            .agg(F.max("in_class").alias("in_class"), F.max("in_inbox").alias("in_inbox")))


def term_log_probs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query-smoothed log-probability of each distinct token of each inbox message per class."""
    t = Tables(spark, tables_dir)
    lines = _lines(t)
    return bayes.term_log_probs(_messages(t), bayes.class_term_counts(lines),
                                bayes.class_totals(lines), "msg_id")


def doc_log_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-likelihood of each inbox message under each class."""
    t = Tables(spark, tables_dir)
    lines = _lines(t)
    return bayes.log_likelihood(_messages(t), bayes.class_term_counts(lines),
                                bayes.class_totals(lines), "msg_id")


def spam_classify_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every inbox message in both prior modes and choose ham or spam."""
    t = Tables(spark, tables_dir)
    return bayes.classify(_lines(t), _messages(t), "msg_id")


def spam_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on held-out corpus lines (doc_id % 10 = 0) of a model fitted on the others."""
    lines = _lines(Tables(spark, tables_dir))
    held = F.col("doc_id") % HOLDOUT_MODULUS == 0
    train, test = lines.filter(~held), lines.filter(held)
    predicted = bayes.classify(train, test.select("doc_id", "text"), "doc_id")
    scored = predicted.join(test.select("doc_id", F.col("class").alias("actual")), "doc_id")
    n = test.select(F.count(F.lit(1)).alias("n"))
    rows = []
    for mode in bayes.PRIOR_MODES:
        rows.append(scored.agg(F.count_if(F.col(f"label_{mode}") == F.col("actual")).alias("correct"))
                    .select(F.lit(mode).alias("mode"), "correct"))
    per_mode = rows[0].unionByName(rows[1])
    return (per_mode.crossJoin(n)
            .select("mode", F.col("n").cast("long"), F.col("correct").cast("long"),
                    F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy")))


def inbox_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Each inbox message once, with its token count and a late-delivery flag, as a clean table."""
    msgs = _messages(Tables(spark, tables_dir))
    late = F.unix_micros("received_at") - F.unix_micros("sent_at") > LATE_AFTER_SECONDS * 1_000_000
    clean = msgs.select("msg_id", "sent_at", "received_at", "text",
                        n_tokens("text").alias("n_tokens"), late.alias("late"))
    return job_output(spark, "inbox_clean", clean, out)


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
# Tokens: strip ASCII whitespace (space, tab, LF, CR, VT, FF) and split on single spaces.

_SQL_TOKENS = r"""
lines AS (
  SELECT doc_id, string_split(source_file, '/')[-2] AS class,
         string_split(trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ' ') AS toks
  FROM mail_corpus),
counts AS (
  SELECT class, token, count(*) AS n FROM (SELECT class, unnest(toks) AS token FROM lines) GROUP BY ALL),
totals AS (
  SELECT class, count(*) AS n_docs, sum(len(toks)) AS n_class_tokens,
         count(*) / sum(count(*)) OVER () AS prior
  FROM lines GROUP BY class)
"""

_SQL_INBOX = r"""
msgs AS (
  SELECT DISTINCT msg_id, received_at,
         string_split(trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ' ') AS toks
  FROM inbox),
terms AS (
  SELECT msg_id, token, count(*) AS q, any_value(len(toks)) AS n_tokens
  FROM (SELECT msg_id, toks, unnest(toks) AS token FROM msgs) GROUP BY msg_id, token),
probs AS (
  SELECT t.msg_id, c.class, t.token, t.q, coalesce(k.n, 0) AS n,
         ln((coalesce(k.n, 0) + t.q) / (c.n_class_tokens + t.n_tokens)) AS log_prob
  FROM terms t CROSS JOIN totals c LEFT JOIN counts k ON k.class = c.class AND k.token = t.token),
lik AS (
  SELECT m.msg_id, c.class, coalesce(len(m.toks), 0) AS n_tokens,
         coalesce((SELECT sum(p.q * p.log_prob) FROM probs p WHERE p.msg_id = m.msg_id AND p.class = c.class), 0.0)
           AS log_likelihood, c.prior
  FROM msgs m CROSS JOIN totals c)
"""

MAIL_CORPUS_TOKENIZE_SQL = "WITH" + _SQL_TOKENS + """
SELECT doc_id, class, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS token FROM lines
"""

CLASS_PRIORS_SQL = "WITH" + _SQL_TOKENS + "SELECT class, n_docs, prior FROM totals"

CLASS_TERM_COUNTS_SQL = "WITH" + _SQL_TOKENS + """
SELECT k.class, k.token, k.n, CAST(t.n_class_tokens AS BIGINT) AS n_class_tokens
FROM counts k JOIN totals t USING (class)
"""

CLASS_VOCABULARY_SQL = "WITH" + _SQL_TOKENS + "," + _SQL_INBOX + """
, inbox_tokens AS (SELECT DISTINCT unnest(toks) AS token FROM msgs)
SELECT class, token, bool_or(in_class) AS in_class, bool_or(in_inbox) AS in_inbox FROM (
  SELECT class, token, true AS in_class, false AS in_inbox FROM counts
  UNION ALL
  SELECT c.class, i.token, false, true FROM inbox_tokens i CROSS JOIN totals c)
GROUP BY class, token
"""

TERM_LOG_PROBS_SQL = "WITH" + _SQL_TOKENS + "," + _SQL_INBOX + """
SELECT msg_id, class, token, q, n, log_prob FROM probs
"""

DOC_LOG_LIKELIHOOD_SQL = "WITH" + _SQL_TOKENS + "," + _SQL_INBOX + """
SELECT msg_id, class, n_tokens, log_likelihood FROM lik
"""

SPAM_CLASSIFY_JOB_SQL = "WITH" + _SQL_TOKENS + "," + _SQL_INBOX + """
, s AS (
  SELECT msg_id,
         max(CASE WHEN class = 'ham' THEN log_likelihood + ln(prior) END) AS ham_log_add,
         max(CASE WHEN class = 'spam' THEN log_likelihood + ln(prior) END) AS spam_log_add,
         max(CASE WHEN class = 'ham' THEN log_likelihood * prior END) AS ham_multiply,
         max(CASE WHEN class = 'spam' THEN log_likelihood * prior END) AS spam_multiply
  FROM lik GROUP BY msg_id)
SELECT *, CASE WHEN spam_log_add > ham_log_add THEN 'spam' ELSE 'ham' END AS label_log_add,
          CASE WHEN spam_multiply > ham_multiply THEN 'spam' ELSE 'ham' END AS label_multiply
FROM s
"""

SPAM_HOLDOUT_ACCURACY_SQL = r"""
WITH all_lines AS (
  SELECT doc_id, string_split(source_file, '/')[-2] AS class,
         string_split(trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ' ') AS toks
  FROM mail_corpus),
lines AS (SELECT * FROM all_lines WHERE doc_id % 10 <> 0),
held AS (SELECT * FROM all_lines WHERE doc_id % 10 = 0),
counts AS (
  SELECT class, token, count(*) AS n FROM (SELECT class, unnest(toks) AS token FROM lines) GROUP BY ALL),
totals AS (
  SELECT class, count(*) AS n_docs, sum(len(toks)) AS n_class_tokens,
         count(*) / sum(count(*)) OVER () AS prior
  FROM lines GROUP BY class),
terms AS (
  SELECT doc_id, token, count(*) AS q, any_value(len(toks)) AS n_tokens
  FROM (SELECT doc_id, toks, unnest(toks) AS token FROM held) GROUP BY doc_id, token),
lik AS (
  SELECT t.doc_id, c.class, c.prior,
         sum(t.q * ln((coalesce(k.n, 0) + t.q) / (c.n_class_tokens + t.n_tokens))) AS l
  FROM terms t CROSS JOIN totals c LEFT JOIN counts k ON k.class = c.class AND k.token = t.token
  GROUP BY t.doc_id, c.class, c.prior),
s AS (
  SELECT doc_id,
         max(CASE WHEN class = 'ham' THEN l + ln(prior) END) AS ham_a,
         max(CASE WHEN class = 'spam' THEN l + ln(prior) END) AS spam_a,
         max(CASE WHEN class = 'ham' THEN l * prior END) AS ham_m,
         max(CASE WHEN class = 'spam' THEN l * prior END) AS spam_m
  FROM lik GROUP BY doc_id),
j AS (
  SELECT h.class,
         CASE WHEN spam_a > ham_a THEN 'spam' ELSE 'ham' END AS la,
         CASE WHEN spam_m > ham_m THEN 'spam' ELSE 'ham' END AS lm
  FROM held h JOIN s USING (doc_id))
SELECT 'log_add' AS mode, count(*) AS n, count(*) FILTER (WHERE la = class) AS correct,
       count(*) FILTER (WHERE la = class) / count(*) AS accuracy FROM j
UNION ALL
SELECT 'multiply', count(*), count(*) FILTER (WHERE lm = class), count(*) FILTER (WHERE lm = class) / count(*) FROM j
"""

INBOX_INGEST_SQL = r"""
SELECT DISTINCT msg_id, sent_at, received_at, text,
       CAST(CASE WHEN text IS NULL THEN 0
            ELSE len(string_split(trim(text, ' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)), ' '))
            END AS INTEGER) AS n_tokens,
       received_at > sent_at + INTERVAL 1 HOUR AS late
FROM inbox
"""
