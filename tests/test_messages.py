import math
import re

import pytest
from pyspark.sql import functions as F

from flintwork.plans import messages as M
from tests.compare import assert_matches, duck

CASES = [
    (M.parse_labelled_messages_job, M.PARSE_LABELLED_MESSAGES_SQL),
    (M.message_whitespace_tokens, M.MESSAGE_WHITESPACE_TOKENS_SQL),
    (M.message_sentences, M.MESSAGE_SENTENCES_SQL),
    (M.message_word_tokens, M.MESSAGE_WORD_TOKENS_SQL),
    (M.message_lemmas, M.MESSAGE_LEMMAS_SQL),
    (M.message_term_frequencies, M.MESSAGE_TERM_FREQUENCIES_SQL),
    (M.message_tfidf, M.MESSAGE_TFIDF_SQL),
    (M.message_tf_normalize, M.MESSAGE_TF_NORMALIZE_SQL),
    (M.message_term_matrix, M.MESSAGE_TERM_MATRIX_SQL),
    (M.term_cooccurrence, M.TERM_COOCCURRENCE_SQL),
    (M.message_length_by_label, M.MESSAGE_LENGTH_BY_LABEL_SQL),
    (M.message_rule_metrics, M.MESSAGE_RULE_METRICS_SQL),
    (M.message_rule_confusion, M.MESSAGE_RULE_CONFUSION_SQL),
    (M.message_rule_misclassified, M.MESSAGE_RULE_MISCLASSIFIED_SQL),
    (M.duplicate_message_report, M.DUPLICATE_MESSAGE_REPORT_SQL),
    (M.late_message_report, M.LATE_MESSAGE_REPORT_SQL),
    (M.sender_spam_profile, M.SENDER_SPAM_PROFILE_SQL),
    (M.spam_campaigns, M.SPAM_CAMPAIGNS_SQL),
    (M.spam_term_association, M.SPAM_TERM_ASSOCIATION_SQL),
    (M.approx_top_terms, M.APPROX_TOP_TERMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_messages_match_sql(spark, data_root, job, sql, which):
    folder = f"{data_root}/{which}"
    assert_matches(job(spark, folder), folder, sql)


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_distinct_senders_within_error(spark, data_root, which):
    folder = f"{data_root}/{which}"
    got = {r.day: r.senders for r in M.approx_distinct_senders(spark, folder).collect()}
    exact = duck(folder, "SELECT CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS day, count(DISTINCT sender) AS n "
                         "FROM messages GROUP BY 1")
    assert len(got) == len(exact)
    for day, n in zip(exact["day"], exact["n"]):
        est = got[day.date() if hasattr(day, "date") else day]
        if n < 100:
            assert est == n
        else:
            assert abs(est - n) <= 0.05 * n


def test_stratified_split_is_stable_and_balanced(spark, data_root):
    folder = f"{data_root}/sf0.01"
    a = M.message_stratified_split(spark, folder)
    b = M.message_stratified_split(spark, folder).repartition(3)
    assert a.exceptAll(b).count() == 0
    for label, n, test in a.groupBy("is_spam").agg(F.count("*"), F.count_if(F.col("split") == "test")).collect():
        assert abs(test / n - 0.2) <= 4 * math.sqrt(0.16 / n)


@pytest.mark.parametrize("job", [
    M.message_term_frequencies,
    M.message_tf_normalize,
    M.message_term_matrix,
    M.message_tfidf,
    M.term_cooccurrence,
], ids=lambda j: j.__name__)
def test_terms_are_counted_in_parts_of_limited_size(spark, sf_mid, monkeypatch, job):
    monkeypatch.setattr(M, "COUNTED_BYTES", 10_000)
    plan = job(spark, sf_mid)._jdf.queryExecution().executedPlan().toString()
    parts = re.findall(r"hashpartitioning\(msg_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert parts and all(int(n) >= 50 for n in parts)


@pytest.mark.parametrize("job", [M.message_term_matrix, M.message_tfidf], ids=lambda j: j.__name__)
def test_counts_are_not_sorted_to_meet_their_terms(spark, sf_small, job):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(threshold, usual)
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
