"""Tab-delimited labelled messages: ``label<TAB>text`` lines with delivery metadata."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flintwork.operators.relational import computed_once

LABELS = ("ham", "spam")


@dataclass
class ParsedMessages:
    valid: DataFrame
    quarantine: DataFrame


def parse_fields(line: str = "line"):
    """(label, content, usable) expressions for one line.

    The label is the first tab field with spaces trimmed; the content is the
    remaining fields joined by one space. A line is usable when it has a tab
    and its label is exactly ``ham`` or ``spam``.
    """
    fields = F.split(F.col(line), "\t", -1)
    label = F.trim(F.get(fields, 0))
    content = F.array_join(F.slice(fields, 2, F.greatest(F.size(fields) - 1, F.lit(0))), " ")
    usable = (F.size(fields) >= 2) & label.isin(*LABELS)
    return label, content, usable


def parse_labelled_messages(messages: DataFrame, deduplicate: bool = True) -> ParsedMessages:
    """Parse message rows once per ``msg_id``; unusable lines go to the quarantine.

    Redelivered copies share every value, so keeping any one row per id is
    exact. The de-duplication is an aggregation on ``msg_id`` and leaves the
    rows hash-partitioned by it, which later per-message steps reuse.
    """
    rows = messages.dropDuplicates(["msg_id"]) if deduplicate else messages
    label, content, usable = parse_fields()
    tagged = computed_once(rows, ["msg_id", "sent_at", "sender", "line"],
                           [label.alias("label"), content.alias("content"), usable.alias("__ok")])
    valid = tagged.filter("__ok").select(
        "msg_id", "sent_at", "sender", "label", "content",
        (F.col("label") == "spam").cast("int").alias("is_spam"))
    quarantine = tagged.filter(~F.col("__ok")).select("msg_id", "line")
    return ParsedMessages(valid, quarantine)
