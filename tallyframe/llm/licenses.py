"""Rule-based licence detection using only built-in Spark SQL functions, without a shuffle.

Keywords are found with one set lookup per word. At each keyword, only that keyword's rules are evaluated, in
descending priority, on a window no longer than the longest rule. The cost per word therefore does not grow
with the total number of rules.
"""

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_sort,
    array_union,
    coalesce,
    col,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    regexp_count,
    regexp_substr,
    size,
    struct,
    transform,
)

from tallyframe.llm.license_rules import BASE_PHRASES, RULES, LicenseRule
from tallyframe.llm.words import alphanumeric_words


def scan_licenses(
    docs: DataFrame,
    rules: Sequence[LicenseRule] = RULES,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
) -> DataFrame:
    """Detect the licences mentioned anywhere in the text of each row of ``docs``. Word offsets are 0-based.

    Returns ``doc_id``, ``n_words`` and
    - ``base_hits``: the ``start`` and ``label`` of every occurrence of a base phrase;
    - ``detections``: ``start``, ``stop``, ``label``, ``priority`` and ``confidence`` of the rule matches that
      neither overlap a higher-priority match nor are contained in one of equal priority. If several rules of
      equal priority match at the same word, the one listed first is used;
    - ``labels``: the sorted, distinct labels from both;
    - ``score``: the highest confidence among the detections, or 0.

    Null or empty text yields zero words, empty arrays and a score of 0. Rows are processed independently, so
    duplicate rows and null ids pass through, and an empty input returns no rows. Other columns are ignored.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    rules = sorted(rules, key=lambda rule: -rule.priority)
    keywords = {rule.keyword for rule in rules} | {
        phrase.split()[0] for phrase in base_phrases
    }
    max_words = max(
        [rule.max_words for rule in rules]
        + [len(phrase.split()) for phrase in base_phrases]
    )
    return (
        docs.select("doc_id", alphanumeric_words(col("text")).alias("words"))
        .withColumns(
            {
                "n_words": size("words").cast("bigint"),
                "sites": _find_keyword_sites(keywords, max_words),
            }
        )
        .select(
            "doc_id",
            "n_words",
            _find_base_hits(base_phrases).alias("base_hits"),
            _match_rules(rules).alias("found"),
        )
        .select(
            "doc_id",
            "n_words",
            "base_hits",
            _suppress_overlapping_matches(col("found"), max_words).alias("detections"),
        )
        .withColumns(
            {
                "labels": array_sort(
                    array_union("base_hits.label", "detections.label")
                ),
                "score": coalesce(array_max("detections.confidence"), lit(0.0)),
            }
        )
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _struct_array_literal(records: list[dict], fields_ddl: str) -> Column:
    """Build an array of structs from a single literal to keep the query plan small."""
    return from_json(lit(json.dumps(records)), f"array<struct<{fields_ddl}>>")


def _find_keyword_sites(keywords: set[str], max_words: int) -> Column:
    """Find each keyword in ``words`` and the ``phrase`` starting there, with a space after every word."""
    keywords_sql = ", ".join(map(_quote_sql_string, sorted(keywords)))
    return transform(
        expr(
            f"filter(sequence(0, size(words)), at -> get(words, at) IN ({keywords_sql}))"
        ),
        lambda index: struct(
            index.alias("start"),
            get("words", index).alias("keyword"),
            concat(
                array_join(F.slice("words", index + 1, max_words), " "), lit(" ")
            ).alias("phrase"),
        ),
    )


def _find_base_hits(base_phrases: Mapping[str, str]) -> Column:
    records = [
        {"phrase": f"{phrase} ", "label": label}
        for phrase, label in base_phrases.items()
    ]
    phrases = _struct_array_literal(records, "phrase: string, label: string")

    def find_site_hits(site: Column) -> Column:
        matching_phrases = F.filter(
            phrases, lambda base: site["phrase"].startswith(base["phrase"])
        )
        return transform(
            matching_phrases,
            lambda base: struct(
                site["start"].alias("start"), base["label"].alias("label")
            ),
        )

    return flatten(transform("sites", find_site_hits))


def _match_rules(rules: Sequence[LicenseRule]) -> Column:
    """Return a detection for the first matching rule at each keyword site, in text order."""
    patterns = [f"^(?:{rule.pattern}) " for rule in rules]
    clauses_by_keyword = defaultdict(str)
    for index, rule in enumerate(rules):
        clauses_by_keyword[
            rule.keyword
        ] += (
            f" WHEN site.phrase RLIKE {_quote_sql_string(patterns[index])} THEN {index}"
        )
    keyword_cases = " ".join(
        f"WHEN {_quote_sql_string(keyword)} THEN CASE{clauses} END"
        for keyword, clauses in clauses_by_keyword.items()
    )
    candidates = expr(
        f"transform(sites, site -> struct(site, CASE site.keyword {keyword_cases} END AS number))"
    )
    rule_lookup = _struct_array_literal(
        [
            rule._replace(pattern=pattern)._asdict()
            for rule, pattern in zip(rules, patterns, strict=True)
        ],
        "label: string, pattern: string, priority: int, confidence: double",
    )

    def build_detection(hit: Column) -> Column:
        site, rule = hit["site"], hit["rule"]
        word_count = regexp_count(
            regexp_substr(site["phrase"], rule["pattern"]), lit(" ")
        )
        return struct(
            site["start"].alias("start"),
            (site["start"] + word_count).alias("stop"),
            *(
                rule[field].alias(field)
                for field in ("label", "priority", "confidence")
            ),
        )

    hits = transform(
        F.filter(candidates, lambda candidate: candidate["number"].isNotNull()),
        lambda hit: struct(
            hit["site"].alias("site"), get(rule_lookup, hit["number"]).alias("rule")
        ),
    )
    return transform(hits, build_detection)


def _suppress_overlapping_matches(matches: Column, max_words: int) -> Column:
    """Drop matches that overlap a higher-priority match or are contained in one of equal priority.

    Matches start at distinct words and span at most ``max_words``, so only nearby array elements can overlap.
    """

    def should_keep(match: Column, index: Column) -> Column:
        def suppresses(other: Column) -> Column:
            overlaps = (other["start"] < match["stop"]) & (
                match["start"] < other["stop"]
            )
            contains = (other["start"] < match["start"]) & (
                match["stop"] <= other["stop"]
            )
            priority_diff = other["priority"] - match["priority"]
            return (overlaps & (priority_diff > 0)) | (contains & (priority_diff == 0))

        neighbours = F.slice(
            matches, greatest(index - max_words, lit(0)) + 1, 2 * max_words + 1
        )
        return ~exists(neighbours, suppresses)

    return F.filter(matches, should_keep)
