"""License detection by sentence matching, using only built-in Spark expressions.

The method is from German, Manabe and Inoue, "A Sentence-Matching Method for Automatic License
Identification of Source Code Files" (2010). A text is split into sentences, and each is normalized
and mapped to the ID of a known license sentence. Ordered rules then match sequences of IDs, and
each rule consumes its matches. As a result, BSD-4-Clause isn't also reported as BSD-3-Clause, and
merely mentioning a license doesn't count as a match.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    flatten,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    trim,
    when,
)

from starloom.llm.columns import column, with_struct_fields
from starloom.llm.license_catalog import (
    DEFAULT_CATALOG,
    LICENSE_CATEGORIES,
    LicenseCatalog,
    LicenseRule,
)

# License texts are hard-wrapped, so a line break ends a sentence only at a blank line, which may
# contain comment markers. Periods in abbreviations and list numbers don't end a sentence.
_SENTENCE_END_PATTERN = r"[.!?](?<!\b(?:v|ver|inc|ltd|e\.g|i\.e)\.)(?<!\n[ \t#*/]{0,12}\d\.)\s|\n[ \t\r#*/;-]*+\n"
_UNKNOWN_SENTENCE_ID = "?"

# Captures each license in an SPDX tag, without its WITH exception: either the first license, or
# one joined to the previous match by AND or OR.
_SPDX_TAG = "spdx-license-identifier:"
_SPDX_LICENSE_PATTERN = rf"(?:{_SPDX_TAG}|\G(?!^)[ \t)]+(?:or|and)\b)[ \t(]*([\w.+-]+)(?:[ \t]+with[ \t]+[\w.-]+)?"


def scan_licenses(
    documents: DataFrame,
    text: str = "text",
    catalog: LicenseCatalog = DEFAULT_CATALOG,
    max_gap: int = 2,
) -> DataFrame:
    """Detect each document's licenses in a single pass without a shuffle, adding these columns:

    ``licenses``
        the distinct licenses matched by the rules, in order of appearance
    ``license``, ``terms``
        the most restrictive license (the first on a tie) and its entry in ``LICENSE_CATEGORIES``;
        null if none matched
    ``license_sentences``
        the IDs of all known sentences in order, including those that no rule matched

    Up to ``max_gap`` unknown sentences are allowed between two sentences of a rule. Notices on
    adjacent lines are each detected even without a period, as is every license in an SPDX tag,
    whether joined by AND or OR. Null or empty text has no licenses, and duplicate rows get
    identical results.
    """
    lower_text = lower(column(text).cast("string"))
    sentence_ids = _evaluate_once(
        lower_text, lambda full_text: _classify_sentences(full_text, catalog)
    )
    return with_struct_fields(
        documents,
        _evaluate_once(sentence_ids, lambda ids: _match_rules(ids, catalog, max_gap)),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def _contains_keyword(lower_text: Column, catalog: LicenseCatalog) -> Column:
    return reduce(
        operator.or_, (lower_text.contains(keyword) for keyword in catalog.cues)
    )


def _split_sentences(lower_text: Column) -> Column:
    """Split text into sentences, rewriting each license in an SPDX tag as a separate notice."""
    spdx_expanded = regexp_replace(
        lower_text, _SPDX_LICENSE_PATTERN, "\n\nlicense $1\n\n"
    )
    return split(
        when(lower_text.contains(_SPDX_TAG), spdx_expanded).otherwise(lower_text),
        _SENTENCE_END_PATTERN,
    )


def _classify_sentences(lower_text: Column, catalog: LicenseCatalog) -> Column:
    """Return an array of the text's sentence IDs, with ``?`` for each unknown sentence."""
    combined_pattern = lit(rf"\b(?:{'|'.join(catalog.sentences.values())})\b")

    def classify_phrase(phrase: Column) -> Column:
        patterns = catalog.sentences.items()
        return coalesce(
            *(when(phrase.rlike(f"^(?:{p})$"), name) for name, p in patterns)
        )

    def classify_sentence(sentence: Column) -> Column:
        expanded = regexp_replace(
            sentence, r"(gpl[ v-]{0,2}[\d.]{1,3})\+", "$1 or later"
        )
        cleaned = trim(regexp_replace(expanded, "[^a-z0-9]+", " "))
        normalized = replace(cleaned, lit("licence"), lit("license"))
        matched_ids = transform(
            regexp_extract_all(normalized, combined_pattern, 0), classify_phrase
        )
        return _evaluate_once(
            when(_contains_keyword(sentence, catalog), matched_ids),
            lambda ids: when(size(ids) > 0, ids).otherwise(lit([_UNKNOWN_SENTENCE_ID])),
        )

    sentence_ids = flatten(transform(_split_sentences(lower_text), classify_sentence))
    return when(_contains_keyword(lower_text, catalog), sentence_ids).otherwise(
        array().cast("array<string>")
    )


def _match_rules(sentence_ids: Column, catalog: LicenseCatalog, max_gap: int) -> Column:
    """Replace each rule's matches with its index, in rule order, and build the result from those."""
    encoded = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    for rule_index, rule in enumerate(catalog.rules):
        encoded = regexp_replace(
            encoded, _build_rule_pattern(rule, max_gap), f"[{rule_index}]"
        )
    rule_indices = regexp_extract_all(encoded, lit(r"\[(\d+)\]"), 1).cast("array<int>")
    license_names = lit([rule.license for rule in catalog.rules])
    category_ranks = lit(
        [LICENSE_CATEGORIES.index(rule.terms) for rule in catalog.rules]
    )

    def pick_stricter(acc: Column, candidate: Column) -> Column:
        return when(
            category_ranks[candidate] > category_ranks[acc], candidate
        ).otherwise(acc)

    def build_result(matched_rules: Column) -> Column:
        strictest = aggregate(matched_rules, get(matched_rules, 0), pick_stricter)
        return struct(
            array_distinct(transform(matched_rules, lambda i: license_names[i])).alias(
                "licenses"
            ),
            get(license_names, strictest).alias("license"),
            get(lit(list(LICENSE_CATEGORIES)), get(category_ranks, strictest)).alias(
                "terms"
            ),
            array_remove(sentence_ids, _UNKNOWN_SENTENCE_ID).alias("license_sentences"),
        )

    empty_array = array().cast("array<int>")
    return _evaluate_once(
        when(size(sentence_ids) > 0, rule_indices).otherwise(empty_array), build_result
    )


def _build_rule_pattern(rule: LicenseRule, max_gap: int) -> str:
    """Build a regex that matches the rule's sentence IDs in a string such as ``<a><?><b>``."""
    gap = f"(?:<{re.escape(_UNKNOWN_SENTENCE_ID)}>){{0,{max_gap}}}"
    pattern, seen_required = "", False
    for token in rule.sentences.split():
        sentence = f"<{re.escape(token.removesuffix('?'))}>"
        is_optional = token.endswith("?")
        if seen_required:
            pattern += f"(?:{gap}{sentence}){'?' * is_optional}"
        else:
            pattern += f"(?:{sentence}{gap})?" if is_optional else sentence
            seen_required = not is_optional
    if not seen_required:
        raise ValueError(
            f"The rule for {rule.license} needs a sentence that isn't optional"
        )
    return pattern
