"""Labelled message jobs: parsing, tokens, sentences, lemmas, term statistics,
keyword-rule evaluation, splits, delivery reports and sender summaries.

Input table ``messages`` has msg_id, sent_at, sender and a raw ``label<TAB>text``
line; redelivered copies repeat a msg_id with identical values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flintwork.functions import text
from flintwork.functions.random import keyed_uniform
from flintwork.functions.timestamps import utc_day
from flintwork.operators import evaluation as ev
from flintwork.operators import lemma_rules
from flintwork.operators import text_features as tfeat
from flintwork.operators.lookup import broadcast_if_small
from flintwork.operators.ordering import range_count, running_max_before, top_k_per_group, with_positions
from flintwork.operators.spectrum import leading_spectrum
from flintwork.session import checkpoint, output_path, read_table
from flintwork.sources.messages import ParsedMessages, parse_labelled_messages

SPLIT_SEED = 20240601
TEST_SHARE = 0.2
# Words that mark a message as spam under the keyword rule.
SPAM_KEYWORDS = ["free", "win", "prize", "claim", "cash", "txt", "urgent"]


# Stored bytes of messages whose terms are counted in one task; in memory their terms take a hundred times as much.
COUNTED_BYTES = 4 << 20


def parsed(spark: SparkSession, folder: str) -> ParsedMessages:
    return parse_labelled_messages(read_table(spark, folder, "messages"))


def valid_messages(spark: SparkSession, folder: str) -> DataFrame:
    return parsed(spark, folder).valid


def messages_to_count(spark: SparkSession, folder: str) -> DataFrame:
    """The valid messages in parts of limited size, for jobs that hold the terms of a whole part in memory."""
    messages = read_table(spark, folder, "messages")
    return parse_labelled_messages(messages.repartition(range_count(messages, COUNTED_BYTES), "msg_id")).valid


def parse_labelled_messages_job(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable msg_id: sent_at, sender, label, content and is_spam."""
    return valid_messages(spark, folder)


def whitespace_token_rows(valid: DataFrame) -> DataFrame:
    return tfeat.explode_tokens(valid, "msg_id", text.whitespace_tokens("content"))


def word_token_rows(valid: DataFrame) -> DataFrame:
    return tfeat.explode_tokens(valid, "msg_id", text.word_tokens("content"))


def lemma_rows(spark: SparkSession, folder: str, valid: DataFrame | None = None) -> DataFrame:
    valid = valid if valid is not None else valid_messages(spark, folder)
    return tfeat.lemmatize(word_token_rows(valid), read_table(spark, folder, "word_forms"),
                           read_table(spark, folder, "stop_words"))


def message_whitespace_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased white-space tokens of each valid message, with positions."""
    return whitespace_token_rows(valid_messages(spark, folder))


def message_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """Sentences of each valid message, split after sentence-ending punctuation."""
    v = valid_messages(spark, folder)
    return v.select("msg_id", F.posexplode(text.sentences("content")).alias("sentence_no", "sentence"))


def message_word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of two or more letters or digits, case kept, with positions."""
    return word_token_rows(valid_messages(spark, folder))


def message_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Base forms of word tokens with stop words removed, renumbered in order."""
    return lemma_rows(spark, folder)


def message_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each distinct white-space token per message."""
    return tfeat.term_frequencies(whitespace_token_rows(messages_to_count(spark, folder)))


def message_tfidf(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts weighted by inverse document frequency over all valid messages."""
    valid = messages_to_count(spark, folder)
    n_docs = valid.count()
    return tfeat.tf_idf(tfeat.term_frequencies(whitespace_token_rows(valid)), n_docs)


def message_tf_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Term counts scaled to unit Euclidean length per message."""
    return tfeat.l2_normalize(message_term_frequencies(spark, folder))


def message_term_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Sparse message-by-term count matrix; terms numbered in code-point order."""
    tf = message_term_frequencies(spark, folder)
    return (tfeat.with_term(tf, tfeat.term_dictionary(tf))
            .select("msg_id", "term_index", F.col("tf").alias("count")))


def term_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and weight for each pair of lemmas found in the same message."""
    return tfeat.cooccurrence(lemma_rows(spark, folder, messages_to_count(spark, folder)))


def message_length_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean and longest length in characters, and mean token count, per label."""
    v = valid_messages(spark, folder)
    chars = F.char_length("content")
    return v.groupBy("label").agg(
        F.count(F.lit(1)).alias("messages"), F.avg(chars).alias("avg_chars"),
        F.max(chars).cast("int").alias("max_chars"),
        F.avg(F.size(text.whitespace_tokens("content"))).alias("avg_tokens"))


def keyword_scores(valid: DataFrame) -> DataFrame:
    """Stand-in spam score: tokens equal to a spam keyword once edge punctuation is stripped."""
    tokens = text.whitespace_tokens("content")
    score = F.size(F.filter(tokens, lambda t: text.strip_non_alnum(t).isin(*SPAM_KEYWORDS))).cast("int")
    return valid.select("msg_id", "is_spam", "content", score.alias("score")).withColumn(
        "prediction", (F.col("score") >= 1).cast("int"))


def message_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC areas of the keyword rule."""
    scored = keyword_scores(valid_messages(spark, folder))
    m = ev.score_metrics(scored, "is_spam", "score", 1)
    return m.select(F.col("rows").alias("messages"), "accuracy", "precision", "recall", "f1", "auc", "auc_hard")


def message_rule_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """The four (is_spam, prediction) counts of the keyword rule."""
    return ev.confusion_cells(keyword_scores(valid_messages(spark, folder)), "is_spam", "prediction")


def message_rule_misclassified(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose keyword prediction disagrees with the label."""
    scored = keyword_scores(valid_messages(spark, folder))
    return scored.filter(F.col("prediction") != F.col("is_spam")).select(
        "msg_id", "is_spam", "prediction", "score", "content")


def stratified_split(valid: DataFrame, seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Add ``split``: 'test' for about ``test_share`` of each label, a pure function of (seed, msg_id).

    The draw ignores the label, so each label is split in the same proportion
    in one pass, whatever its size.
    """
    u = keyed_uniform("msg_id", seed, "split")
    return valid.withColumn("split", F.when(u < test_share, "test").otherwise("train"))


def split_counts(split: DataFrame) -> DataFrame:
    """Messages per label and split."""
    return split.groupBy("is_spam", "split").agg(F.count(F.lit(1)).alias("messages"))


def message_stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Train or test for every valid message, about 80/20 within each label.

    The number of messages per label and split is stored as ``message_split_counts``.
    """
    split = stratified_split(valid_messages(spark, folder)).select("msg_id", "is_spam", "split")
    split_counts(split).write.mode("overwrite").parquet(output_path(spark, "message_split_counts", folder))
    return split


def duplicate_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Message ids delivered more than once, their copy count and whether the copies agree."""
    m = read_table(spark, folder, "messages")
    row = F.struct("sent_at", "sender", "line")
    return (m.groupBy("msg_id")
            .agg(F.count(F.lit(1)).alias("copies"), F.min(row).eqNullSafe(F.max(row)).alias("identical"))
            .filter(F.col("copies") > 1))


def late_message_report(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that arrived after messages sent later, with the lateness in whole seconds."""
    once = read_table(spark, folder, "messages").select("msg_id", "sent_at").dropDuplicates(["msg_id"])
    withprev = running_max_before(once, "msg_id", "sent_at", "__latest_before")
    late = F.floor((F.unix_micros("__latest_before") - F.unix_micros("sent_at")) / F.lit(1_000_000)).cast("bigint")
    return withprev.select("msg_id", "sent_at", late.alias("lateness_seconds")).filter(
        F.col("lateness_seconds") > 0)


def approx_distinct_senders(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct senders per UTC day from mergeable HLL sketches (about 0.8% error)."""
    m = read_table(spark, folder, "messages")
    return (m.groupBy(utc_day(F.col("sent_at")).alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("sender", lg_k)).cast("bigint").alias("senders")))


def sender_spam_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, spam share and first and last send time per sender.

    The aggregates are algebraic, so each task sends one partial row per sender
    and a sender holding a tenth of the rows costs no more than any other.
    """
    v = valid_messages(spark, folder)
    return (v.groupBy("sender")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum("is_spam").cast("bigint").alias("spam"),
                 F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
            .select("sender", "messages", "spam", (F.col("spam") / F.col("messages")).alias("spam_share"),
                    "first_sent", "last_sent"))


def approx_top_terms(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The ``k`` lemmas found in most messages of each label.

    Counts are exact: each message contributes each of its lemmas once, the
    counts are combined on the map side, and the top ``k`` is taken per label in
    two rounds so no label's vocabulary is ranked in one task.
    """
    valid = valid_messages(spark, folder)
    lemmas = lemma_rows(spark, folder, valid)
    per_doc = lemmas.select("msg_id", "lemma").distinct()
    labelled = per_doc.join(valid.select("msg_id", "label"), "msg_id")
    counts = labelled.groupBy("label", "lemma").agg(F.count(F.lit(1)).alias("messages"))
    top = top_k_per_group(counts, ["label"], [F.col("messages").desc(), F.col("lemma").asc()], k,
                          spread_key=F.xxhash64("lemma"))
    return top.select("label", "lemma", "messages", F.col("rank").cast("int"))


def spam_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    """Spam texts carried by two or more messages, with their senders and time span.

    Texts are equal when their white-space tokens are, whatever the case. Copies of one text
    are combined on the map side first, so a campaign of any size stays one row per task and sender.
    """
    tokens = text.whitespace_tokens("content")
    spam = (valid_messages(spark, folder).filter("is_spam = 1")
            .select(F.array_join(tokens, " ").alias("text"), "sender", "sent_at").filter("text != ''"))
    return (spam.groupBy("text")
            .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("sender").alias("senders"),
                 F.min("sent_at").alias("first_sent"), F.max("sent_at").alias("last_sent"))
            .filter("messages > 1"))


def spam_term_association(spark: SparkSession, folder: str) -> DataFrame:
    """Chi-square statistic, without continuity correction, of each lemma's presence against the label."""
    valid = valid_messages(spark, folder)
    totals = valid.agg(F.count_if(F.col("is_spam") == 1).alias("spam"), F.count_if(F.col("is_spam") == 0).alias("ham")).first()
    present = lemma_rows(spark, folder, valid).select("msg_id", "lemma").distinct()
    counts = (present.join(valid.select("msg_id", "is_spam"), "msg_id").groupBy("lemma")
              .agg(F.count_if(F.col("is_spam") == 1).alias("spam_messages"),
                   F.count_if(F.col("is_spam") == 0).alias("ham_messages")))
    a, b = F.col("spam_messages").cast("double"), F.col("ham_messages").cast("double")
    c, d = F.lit(float(totals.spam)) - a, F.lit(float(totals.ham)) - b
    chi_square = F.try_divide((a + b + c + d) * F.pow(a * d - b * c, F.lit(2.0)), (a + b) * (c + d) * (a + c) * (b + d))
    return counts.select("lemma", "spam_messages", "ham_messages", chi_square.alias("chi_square"))


def message_rule_auc_interval(spark: SparkSession, folder: str) -> DataFrame:
    """ROC area of the keyword rule with its 95% bootstrap interval."""
    scored = keyword_scores(valid_messages(spark, folder))
    return ev.auc_interval(scored, "is_spam", "score").withColumnRenamed("rows", "messages")


def term_spectrum(valid: DataFrame, path: str, directions: int = 100) -> DataFrame:
    """Singular values of the centred message-by-term weights, and the share of the variance up to each.

    Stores every message's coordinates on these directions, with ``msg_id``, under ``path``.
    """
    spark = valid.sparkSession
    numbered = checkpoint(with_positions(valid.select("msg_id"), [F.col("msg_id")]).select("msg_id", (F.col("pos") - 1).alias("i")))
    rows = numbered.count()
    weights = tfeat.tf_idf(tfeat.term_frequencies(whitespace_token_rows(valid)), rows)
    terms = checkpoint(tfeat.term_dictionary(weights))
    cells = checkpoint(weights.join(terms, "term").join(numbered, "msg_id").select("i", F.col("term_index").alias("j"), F.col("weight").alias("v")))
    found = leading_spectrum(cells, rows, terms.count(), directions)
    empty = F.array(*map(F.lit, found.of_empty_rows)).cast("array<double>")
    (numbered.join(found.coordinates, "i", "left").select("msg_id", F.coalesce("coordinates", empty).alias("coordinates"))
     .write.mode("overwrite").parquet(path))
    shares = (found.singular_values**2).cumsum() / (found.total or 1.0)
    table = [(rank, float(value), float(share)) for rank, (value, share) in enumerate(zip(found.singular_values, shares), 1)]
    return spark.createDataFrame(table, "rank int, singular_value double, explained_variance double")


def message_term_spectrum(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 strongest directions of the whole message-by-term matrix."""
    return term_spectrum(valid_messages(spark, folder), output_path(spark, "message_coordinates", folder))


LEMMA_FOLDS = 5


def learn_lemmas(forms: DataFrame, words: DataFrame, path: str) -> DataFrame:
    """Base forms predicted for each pair of ``forms`` by rules learned without its lemma.

    Rules learned from all pairs are then applied to the ``word`` values that the lexicon lacks. Those base
    forms are stored under ``path``, beside the share of right predictions.
    """
    spark = forms.sparkSession
    fold = F.pmod(F.xxhash64("lemma"), F.lit(LEMMA_FOLDS)).cast("int")
    pairs = forms.select("form", "lemma", fold.alias("fold"))
    others = F.explode(F.array_remove(F.sequence(F.lit(0), F.lit(LEMMA_FOLDS - 1)), F.col("fold")))
    rules = lemma_rules.learn_rules(pairs.select("form", "lemma", others.alias("fold")), ["fold"])
    predicted = lemma_rules.base_forms(pairs.select("fold", F.col("form").alias("word")), rules, ["fold"])
    tested = checkpoint(pairs.join(predicted.withColumnRenamed("word", "form"), ["fold", "form"]).select("form", "lemma", "fold", "predicted"))
    (tested.agg(F.count(F.lit(1)).alias("forms"), F.avg((F.col("predicted") == F.col("lemma")).cast("double")).alias("right_share"))
     .write.mode("overwrite").parquet(f"{path}/held_out"))
    known = forms.select(F.col("form").alias("word")).union(forms.select("lemma")).distinct()
    unknown = words.select("word").distinct().join(broadcast_if_small(known), "word", "left_anti")
    lemma_rules.base_forms(unknown, lemma_rules.learn_rules(forms)).write.mode("overwrite").parquet(f"{path}/words")
    return tested


def learn_lemma_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out base forms of the word-form lexicon; rules from all of it find those of unknown message words."""
    words = word_token_rows(valid_messages(spark, folder)).select(F.lower("token").alias("word"))
    return learn_lemmas(read_table(spark, folder, "word_forms"), words, output_path(spark, "lemma_rules", folder))


# Reference SQL (DuckDB dialect) over the input tables, stating each result exactly.

_PARSED = r"""
WITH once AS (
  SELECT msg_id, any_value(sent_at) AS sent_at, any_value(sender) AS sender, any_value(line) AS line
  FROM messages GROUP BY msg_id
), fields AS (
  SELECT msg_id, sent_at, sender, string_split(line, chr(9)) AS parts FROM once
), parsed AS (
  SELECT msg_id, sent_at, sender, trim(parts[1]) AS label, array_to_string(parts[2:], ' ') AS content,
         CAST(CASE WHEN trim(parts[1]) = 'spam' THEN 1 ELSE 0 END AS INTEGER) AS is_spam
  FROM fields WHERE len(parts) >= 2 AND trim(parts[1]) IN ('ham', 'spam')
)"""

_WS_TOKENS = r""", ws AS (
  SELECT msg_id, CAST(pos AS INTEGER) AS pos, token FROM (
    SELECT msg_id, unnest(range(0, len(toks))) AS pos, unnest(toks) AS token
    FROM (SELECT msg_id, regexp_extract_all(lower(content), '\S+') AS toks FROM parsed))
)"""

_LEMMAS = r""", words AS (
  SELECT msg_id, unnest(range(0, len(toks))) AS pos, unnest(toks) AS token
  FROM (SELECT msg_id, regexp_extract_all(content, '[\p{L}\p{Nd}]{2,}') AS toks FROM parsed)
), mapped AS (
  SELECT w.msg_id, w.pos, coalesce(f.lemma, lower(w.token)) AS lemma
  FROM words w LEFT JOIN word_forms f ON f.form = lower(w.token)
), lem AS (
  SELECT msg_id, CAST(row_number() OVER (PARTITION BY msg_id ORDER BY pos) - 1 AS INTEGER) AS pos, lemma
  FROM mapped WHERE lemma NOT IN (SELECT word FROM stop_words)
)"""

_TF = """, tf AS (SELECT msg_id, token AS term, count(*) AS tf FROM ws GROUP BY msg_id, token)"""

_SCORED = r""", scored AS (
  SELECT msg_id, is_spam, content, CAST(len(list_filter(regexp_extract_all(lower(content), '\S+'),
         lambda t: regexp_replace(t, '^[^\p{L}\p{Nd}]+|[^\p{L}\p{Nd}]+$', '', 'g')
              IN ('free', 'win', 'prize', 'claim', 'cash', 'txt', 'urgent'))) AS INTEGER) AS score
  FROM parsed
), pred AS (SELECT *, CAST(score >= 1 AS INTEGER) AS prediction FROM scored)"""

PARSE_LABELLED_MESSAGES_SQL = _PARSED + "\nSELECT * FROM parsed"

MESSAGE_WHITESPACE_TOKENS_SQL = _PARSED + _WS_TOKENS + "\nSELECT * FROM ws"

MESSAGE_SENTENCES_SQL = _PARSED + r"""
SELECT msg_id, CAST(sentence_no AS INTEGER) AS sentence_no, sentence FROM (
  SELECT msg_id, unnest(range(0, len(s))) AS sentence_no, unnest(s) AS sentence FROM (
    SELECT msg_id, list_filter(list_transform(
        regexp_extract_all(content, '(?s)(.*?[.!?]+(?:\s|$)|.+$)', 1),
        lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> '') AS s
    FROM parsed))
"""

MESSAGE_WORD_TOKENS_SQL = _PARSED + r"""
SELECT msg_id, CAST(pos AS INTEGER) AS pos, token FROM (
  SELECT msg_id, unnest(range(0, len(toks))) AS pos, unnest(toks) AS token
  FROM (SELECT msg_id, regexp_extract_all(content, '[\p{L}\p{Nd}]{2,}') AS toks FROM parsed))
"""

MESSAGE_LEMMAS_SQL = _PARSED + _LEMMAS + "\nSELECT msg_id, pos, lemma FROM lem"

MESSAGE_TERM_FREQUENCIES_SQL = _PARSED + _WS_TOKENS + _TF + "\nSELECT msg_id, term, tf FROM tf"

MESSAGE_TFIDF_SQL = _PARSED + _WS_TOKENS + _TF + """
, n AS (SELECT count(*) AS n FROM parsed), d AS (SELECT term, count(*) AS df FROM tf GROUP BY term)
SELECT tf.msg_id, tf.term, tf.tf, d.df, tf.tf * ln((n.n + 1.0) / (d.df + 1.0)) AS weight
FROM tf JOIN d USING (term) CROSS JOIN n
"""

MESSAGE_TF_NORMALIZE_SQL = _PARSED + _WS_TOKENS + _TF + """
SELECT msg_id, term, tf / sqrt(sum(tf * tf) OVER (PARTITION BY msg_id)) AS value FROM tf
"""

MESSAGE_TERM_MATRIX_SQL = _PARSED + _WS_TOKENS + _TF + """
, vocab AS (SELECT term, row_number() OVER (ORDER BY term) - 1 AS idx FROM (SELECT DISTINCT term FROM tf))
SELECT tf.msg_id, CAST(vocab.idx AS BIGINT) AS term_index, tf.tf AS count FROM tf JOIN vocab USING (term)
"""

TERM_COOCCURRENCE_SQL = _PARSED + _LEMMAS + """
, c AS (SELECT msg_id, lemma, count(*) AS c FROM lem GROUP BY msg_id, lemma)
SELECT a.lemma AS lemma_a, b.lemma AS lemma_b, count(*) AS messages, CAST(sum(a.c * b.c) AS BIGINT) AS weight
FROM c a JOIN c b ON a.msg_id = b.msg_id AND a.lemma < b.lemma
GROUP BY a.lemma, b.lemma
"""

MESSAGE_LENGTH_BY_LABEL_SQL = _PARSED + r"""
SELECT label, count(*) AS messages, avg(length(content)) AS avg_chars,
       CAST(max(length(content)) AS INTEGER) AS max_chars,
       avg(len(regexp_extract_all(lower(content), '\S+'))) AS avg_tokens
FROM parsed GROUP BY label
"""

MESSAGE_RULE_METRICS_SQL = _PARSED + _SCORED + """
, c AS (
  SELECT CAST(count(*) FILTER (WHERE is_spam = 1 AND prediction = 1) AS DOUBLE) AS tp,
         CAST(count(*) FILTER (WHERE is_spam = 0 AND prediction = 1) AS DOUBLE) AS fp,
         CAST(count(*) FILTER (WHERE is_spam = 0 AND prediction = 0) AS DOUBLE) AS tn,
         CAST(count(*) FILTER (WHERE is_spam = 1 AND prediction = 0) AS DOUBLE) AS fn
  FROM pred
), per_score AS (
  SELECT score, count(*) FILTER (WHERE is_spam = 1) AS pos, count(*) FILTER (WHERE is_spam = 0) AS neg
  FROM pred GROUP BY score
), ranked AS (
  SELECT pos, neg, coalesce(sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
         AS below FROM per_score
), auc AS (
  SELECT sum(pos * (below + neg / 2.0)) / NULLIF(CAST(sum(pos) AS DOUBLE) * sum(neg), 0) AS auc FROM ranked
)
SELECT CAST(tp + fp + tn + fn AS BIGINT) AS messages,
       (tp + tn) / NULLIF(tp + fp + tn + fn, 0) AS accuracy,
       tp / NULLIF(tp + fp, 0) AS precision,
       tp / NULLIF(tp + fn, 0) AS recall,
       2 * (tp / NULLIF(tp + fp, 0)) * (tp / NULLIF(tp + fn, 0))
         / NULLIF(tp / NULLIF(tp + fp, 0) + tp / NULLIF(tp + fn, 0), 0) AS f1,
       auc.auc AS auc,
       (tp / NULLIF(tp + fn, 0) + tn / NULLIF(tn + fp, 0)) / 2 AS auc_hard
FROM c CROSS JOIN auc
"""

MESSAGE_RULE_CONFUSION_SQL = _PARSED + _SCORED + """
SELECT cells.is_spam, cells.prediction, CAST(coalesce(n.k, 0) AS BIGINT) AS messages
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) cells(is_spam, prediction)
LEFT JOIN (SELECT is_spam, prediction, count(*) AS k FROM pred GROUP BY is_spam, prediction) n
  USING (is_spam, prediction)
"""

MESSAGE_RULE_MISCLASSIFIED_SQL = _PARSED + _SCORED + """
SELECT msg_id, is_spam, prediction, score, content FROM pred WHERE prediction <> is_spam
"""

DUPLICATE_MESSAGE_REPORT_SQL = """
SELECT msg_id, count(*) AS copies, count(DISTINCT (sent_at, sender, line)) = 1 AS identical
FROM messages GROUP BY msg_id HAVING count(*) > 1
"""

LATE_MESSAGE_REPORT_SQL = """
WITH once AS (SELECT msg_id, any_value(sent_at) AS sent_at FROM messages GROUP BY msg_id),
r AS (SELECT msg_id, sent_at,
             max(sent_at) OVER (ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM once)
SELECT * FROM (
  SELECT msg_id, sent_at, CAST(floor((epoch_us(prev) - epoch_us(sent_at)) / 1000000.0) AS BIGINT) AS lateness_seconds
  FROM r) WHERE lateness_seconds > 0
"""

SENDER_SPAM_PROFILE_SQL = _PARSED + """
SELECT sender, count(*) AS messages, CAST(sum(is_spam) AS BIGINT) AS spam,
       sum(is_spam) / count(*) AS spam_share, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM parsed GROUP BY sender
"""

SPAM_CAMPAIGNS_SQL = _PARSED + r"""
SELECT array_to_string(regexp_extract_all(lower(content), '\S+'), ' ') AS text, count(*) AS messages,
       count(DISTINCT sender) AS senders, min(sent_at) AS first_sent, max(sent_at) AS last_sent
FROM parsed WHERE is_spam = 1 AND regexp_matches(content, '\S') GROUP BY 1 HAVING count(*) > 1
"""

SPAM_TERM_ASSOCIATION_SQL = _PARSED + _LEMMAS + """
, n AS (SELECT sum(is_spam) AS spam, count(*) - sum(is_spam) AS ham FROM parsed)
, cells AS (
  SELECT d.lemma, CAST(sum(p.is_spam) AS DOUBLE) AS a, CAST(count(*) - sum(p.is_spam) AS DOUBLE) AS b
  FROM (SELECT DISTINCT msg_id, lemma FROM lem) d JOIN parsed p USING (msg_id) GROUP BY d.lemma
), filled AS (SELECT lemma, a, b, n.spam - a AS c, n.ham - b AS d FROM cells CROSS JOIN n)
SELECT lemma, CAST(a AS BIGINT) AS spam_messages, CAST(b AS BIGINT) AS ham_messages,
       (a + b + c + d) * (a * d - b * c) ** 2 / NULLIF((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square
FROM filled
"""

APPROX_TOP_TERMS_SQL = _PARSED + _LEMMAS + """
, counts AS (
  SELECT p.label, d.lemma, count(*) AS messages
  FROM (SELECT DISTINCT msg_id, lemma FROM lem) d JOIN parsed p USING (msg_id)
  GROUP BY p.label, d.lemma
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY messages DESC, lemma ASC) AS rank FROM counts
)
SELECT label, lemma, messages, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= 20
"""


def message_tagged_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Word tokens of each valid message with a coarse part-of-speech tag and the base form it implies."""
    valid = valid_messages(spark, folder)
    return tfeat.tagged_lemmas(valid, text.word_tokens("content"), read_table(spark, folder, "word_forms"))
