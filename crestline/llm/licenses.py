"""Detect license notices with ordered signature rules, using only built-in Spark functions.

Text is tokenized into words so that matching ignores case, punctuation and line breaks. Each rule
in ``license_rules`` starts with a keyword, and its regex is evaluated only where that keyword
occurs, so most documents never run a rule's regex. A detection is suppressed if it overlaps a
higher-priority detection or is contained in another of equal priority. If two detections have the
same span and priority, the earlier rule takes precedence.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    from_json,
    get,
    inline,
    inline_outer,
    lit,
    regexp_extract_all,
    regexp_substr,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crestline.llm.corpus import lower_ascii, repartition_if_small, select_texts
from crestline.llm.license_rules import RULES, LicenseRule

# Maximum number of words a signature can span.
SIGNATURE_WORDS = 32

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULE_SCHEMA = (
    "rule int, keyword string, label string, pattern string, priority int, confidence double,"
    " base boolean"
)


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Find the license notices in each document.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Returns
    one row per ``doc_id``, even for duplicate input rows, with ``n_words`` and ``detections``
    sorted by position. Each detection has zero-based word offsets ``start`` and ``end``
    (exclusive), a ``rule`` index into ``rules``, that rule's ``label``, ``confidence`` and
    ``base``, and a ``suppressed`` flag set when another detection overrides it. Null and empty
    texts have no words.

    Texts are never truncated. Extra columns and rows with a null ID are ignored. Empty input
    produces an empty result.
    """
    rule_table = broadcast(_build_rule_table(docs.sparkSession, rules))
    match = regexp_substr("context", concat(lit("^(?:"), "pattern", lit(")(?![^ ])")))
    matches = (
        _find_keyword_positions(docs, sorted({rule.keyword for rule in rules}))
        .join(rule_table, "keyword", "left")
        .withColumn("end", col("start") + array_size(split(match, " ")))
        .filter(col("end").isNotNull() | col("keyword").isNull())
        .drop("keyword", "context", "pattern")
        .repartition("doc_id")
        .distinct()
    )
    detection = struct(
        "start", "end", "rule", "label", "confidence", "base", "suppressed"
    )
    detections = sort_array(collect_list(when(col("end").isNotNull(), detection)))
    return (
        matches.withColumn(
            "suppressed", _is_suppressed(sorted({r.priority for r in rules}))
        )
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), detections.alias("detections"))
    )


def _build_rule_table(spark: SparkSession, rules: Sequence[LicenseRule]) -> DataFrame:
    rows = [
        {"rule": i, "keyword": rule.keyword, **asdict(rule)}
        for i, rule in enumerate(rules)
    ]
    rule_array = from_json(lit(json.dumps(rows)), f"array<struct<{_RULE_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(rule_array))


def _find_keyword_positions(docs: DataFrame, keywords: list[str]) -> DataFrame:
    """Return each keyword occurrence with its context, plus a null-keyword row per document."""

    def build_hit(start: Column) -> Column:
        # Inside a lambda, ``slice`` would copy the entire word array for every keyword.
        indices = sequence(start, start + SIGNATURE_WORDS - 1)
        context = array_join(transform(indices, lambda i: get("words", i)), " ")
        keyword = get("words", start)
        return struct(
            start.alias("start"), keyword.alias("keyword"), context.alias("context")
        )

    words = regexp_extract_all(lower_ascii(col("text")), lit(_WORD_PATTERN), 0)
    starts = array_compact(
        transform("words", lambda word, i: when(word.isin(keywords), i))
    )
    hits = transform(array_append(starts, lit(None).cast("int")), build_hit)
    return (
        repartition_if_small(select_texts(docs))
        .select("doc_id", words.alias("words"))
        .select(
            "doc_id",
            size("words").cast("bigint").alias("n_words"),
            hits.alias("places"),
        )
        .select("doc_id", "n_words", inline_outer("places"))
    )


def _is_suppressed(priorities: list[int]) -> Column:
    """Flag overridden detections in each document, using two window scans to avoid a self-join."""
    doc_window = Window.partitionBy("doc_id")
    frame = (Window.unboundedPreceding, -1)
    preceding = doc_window.orderBy("start", desc("end"), "rule").rowsBetween(*frame)
    following = doc_window.orderBy(desc("start"), "end", desc("rule")).rowsBetween(
        *frame
    )
    start = col("start")
    end = col("end")
    priority = col("priority")

    suppressed = lit(False)
    for level in priorities:
        is_overridden = (
            (F.max(when(priority == level, end)).over(preceding) >= end)
            | (F.max(when(priority > level, end)).over(preceding) > start)
            | (F.min(when(priority > level, start)).over(following) < end)
        )
        suppressed = suppressed | ((priority == level) & is_overridden)
    return coalesce(suppressed, lit(False))
