"""Detect licences by sentence matching.

This follows German, Manabe and Inoue ("A Sentence-Matching Method for Automatic License
Identification of Source Code Files", 2010): split a text into sentences, keep the legal ones,
normalise them, map each to the identifier of a known sentence, and match the resulting sequence
against ordered rules. The scan is a single projection, with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rooftally.llm.columns import let, text_of
from rooftally.llm.licence_rules import (
    DENIAL_PATTERN,
    GRANT_PATTERN,
    LEGAL_TERMS_PATTERN,
    LICENCE_NAME_PATTERNS,
    RESTRICTION_PATTERN,
    LICENCE_RULES,
    SENTENCE_PATTERNS,
    SPDX_TAG_TO_LICENCE,
)
from rooftally.llm.rows import pack_row, unpack_row

UNKNOWN = "unknown"
RESTRICTION = "restriction"

_PROSE = "prose"
_WILDCARD = "..."

# Splitting on full stops can leave fragments that are only a clause number.
_HAS_WORDS = r"\p{L}{4}|\p{L}\s\p{L}"

_LEGAL_TERM = rf"(?i)\b(?:un|non|[al])?(?:{LEGAL_TERMS_PATTERN})"

# An unmatched sentence is reported as unknown only if it is clearly about licensing.
_STRONG_LEGAL_TERM = r"\b(?:licens|copyright|permission|warrant|liab|redistribut)"

# An SPDX tag ends after its expression; licence and copyright tags extend to the end of the line.
_SPDX_OPERAND = r"[a-z0-9][a-z0-9.:-]*(?<![.:-])\+?"
_SPDX_TAG = rf"spdx-license-identifier:[ \t(]*+({_SPDX_OPERAND}(?:[ \t)]*+(?:\b(?:and|or|with)\b|[,/])[ \t(]*+{_SPDX_OPERAND})*+)"
_TAG_LINE = r"(?im)^\W{0,8}(?:licen[sc]e:|copyright (?:\(c\)|©|\d{4})).*$"

# Licences are often hard-wrapped inside comments, so a single line break does not end a sentence.
# Sentences end at terminal punctuation (unless it abbreviates "version" or a copyright holder's name),
# at a colon that ends a line, or at a line without words.
_SENTENCE_END = r"[.!?](?<!\b(?:[A-Zv]|(?i:inc|ltd|corp|llc))\.)(?=\s|$)|:[ \t]*\r?\n|\n[ \t\r/*#;%=-]*\n"


def scan_licences(
    docs: DataFrame,
    text: str = "text",
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[tuple[str, str]] = LICENCE_RULES,
) -> DataFrame:
    """Add ``licences``, ``licence_sentences`` and ``n_unknown_sentences`` to every row.

    ``licences`` lists the distinct SPDX identifiers found anywhere in the text, in order of appearance. A
    family named without a version is reported unversioned, and the full text of a GNU licence gets neither
    ``-only`` nor ``-or-later``. A public domain dedication is ``Public-Domain``, and a reservation of rights
    not followed by a licence is ``All-Rights-Reserved``. A licence that is only mentioned is ignored.

    Every operand of an SPDX tag is listed, recognised or not, and an exception stays with its licence, as in
    ``Apache-2.0 WITH LLVM-exception``. If a sentence prohibits commercial or military use, each licence that
    does not already do so gets a suffix, as in ``MIT WITH restriction``.

    ``licence_sentences`` is the identifier sequence passed to the rules. An unrecognised sentence appears as
    ``unknown`` if it is about licensing or occurs between the clauses of a licence. This breaks the rule
    match, so a modified licence is not reported as the original. However, long licences are matched only by
    their opening sentences, and clauses only by key phrases. Null texts and texts without legal sentences
    get empty arrays. Rows are processed independently, so duplicate rows get identical results.
    """
    text_col = text_of(text)
    legal_identifiers = let(
        _extract_identifiers(text_col, sentence_patterns),
        lambda identifiers: _drop_prose(identifiers, rules),
    )
    identifiers = F.when(text_col.rlike(_LEGAL_TERM), legal_identifiers).otherwise(
        F.array()
    )
    sequence = F.col("licence_sentences")
    scanned = pack_row(docs, identifiers.alias("licence_sentences")).withColumns(
        {
            "licences": F.when(
                F.size(sequence) > 0, _apply_rules(sequence, rules)
            ).otherwise(F.array()),
            "n_unknown_sentences": F.size(
                F.filter(sequence, lambda identifier: identifier == UNKNOWN)
            ),
        }
    )
    return unpack_row(scanned, "licences", "licence_sentences", "n_unknown_sentences")


def _extract_identifiers(text: Column, sentence_patterns: Mapping[str, str]) -> Column:
    def identify_sentence(sentence: Column) -> Column:
        return (
            F.when(
                ~sentence.rlike(_LEGAL_TERM),
                F.array_repeat(F.lit(_PROSE), sentence.rlike(_HAS_WORDS).cast("int")),
            )
            .when(sentence.rlike(f"(?i){_SPDX_TAG}"), _parse_spdx_tag(sentence))
            .otherwise(
                let(
                    _normalise_sentence(sentence),
                    lambda normalised: _classify_sentence(
                        normalised, sentence_patterns
                    ),
                )
            )
        )

    for tag_pattern in (_TAG_LINE, f"(?i){_SPDX_TAG}"):
        text = F.regexp_replace(text, tag_pattern, "\n\n$0\n\n")
    return F.flatten(F.transform(F.split(text, _SENTENCE_END), identify_sentence))


def _drop_prose(identifiers: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Drop prose sentences, first marking any prose or restriction that interrupts a licence as ``unknown``."""
    non_terminal_steps = {
        step
        for steps in (steps.split() for _, steps in rules)
        for step, next_step in zip(steps, steps[1:])
        if _WILDCARD not in (step, next_step) and not step.endswith("?")
    }

    def mark_interruption(identifier: Column, index: Column) -> Column:
        interrupts_rule = identifier.isin(_PROSE, RESTRICTION) & F.get(
            identifiers, index - 1
        ).isin(sorted(non_terminal_steps))
        return F.when(interrupts_rule, UNKNOWN).otherwise(identifier)

    return F.array_remove(F.transform(identifiers, mark_interruption), _PROSE)


def _parse_spdx_tag(sentence: Column) -> Column:
    """Return ``grants:<licence>`` for each operand of an SPDX tag. Unrecognised operands are kept verbatim."""
    tag_to_licence = F.map_from_arrays(
        F.lit(list(SPDX_TAG_TO_LICENCE)), F.lit(list(SPDX_TAG_TO_LICENCE.values()))
    )

    def parse_operand(operand: Column) -> Column:
        names = F.split(operand, "(?i) with ")
        canonical_names = F.transform(
            names, lambda name: F.coalesce(tag_to_licence[F.lower(name)], name)
        )
        return F.concat(F.lit("grants:"), F.array_join(canonical_names, " WITH "))

    expression = F.regexp_replace(
        F.regexp_extract(sentence, f"(?i){_SPDX_TAG}", 1), r"[ \t()]+", " "
    )
    return F.transform(F.split(expression, "(?i) (?:and|or) | ?[,/] ?"), parse_operand)


def _normalise_sentence(sentence: Column) -> Column:
    us_spelling = F.replace(F.lower(sentence), F.lit("licenc"), F.lit("licens"))
    return F.trim(
        F.regexp_replace(
            F.regexp_replace(us_spelling, r"(?<!\d)\.|\.(?!\d)", " "),
            "[^a-z0-9.+]+",
            " ",
        )
    )


def _classify_sentence(
    sentence: Column, sentence_patterns: Mapping[str, str]
) -> Column:
    """Return a sentence's identifiers: usually one, or one per licence if it grants several."""
    first_match = F.coalesce(
        *[
            F.when(sentence.rlike(pattern), name)
            for name, pattern in sentence_patterns.items()
        ],
        F.lit(None),
    )
    denial = F.when(sentence.rlike(DENIAL_PATTERN), "denial")
    unknown = F.when(sentence.rlike(_STRONG_LEGAL_TERM), UNKNOWN)
    restriction = F.when(sentence.rlike(RESTRICTION_PATTERN), RESTRICTION)
    fallback = F.array(
        F.coalesce(denial, first_match, restriction, unknown, F.lit(_PROSE))
    )
    identifiers = let(
        _extract_grants(sentence),
        lambda grants: F.when(F.size(grants) > 0, grants).otherwise(fallback),
    )
    return F.array_union(identifiers, F.array_compact(F.array(restriction)))


def _extract_grants(sentence: Column) -> Column:
    """Return ``grants:<licence>`` for each licence listed directly after a grant phrase that is not denied."""

    def replace_name_with_index(
        text: Column, indexed_pattern: tuple[int, str]
    ) -> Column:
        return F.regexp_replace(
            text, rf"(?<![^ ]){indexed_pattern[1]}(?![^ ])", f"<{indexed_pattern[0]}>"
        )

    encoded = reduce(
        replace_name_with_index,
        enumerate(LICENCE_NAME_PATTERNS.values()),
        F.regexp_replace(sentence, DENIAL_PATTERN, "denied"),
    )
    filler = "the|an?|gnu|terms|conditions|of|either|both|and|or|licenses?|version|international"
    licence_lists = F.regexp_extract_all(
        encoded, F.lit(rf"{GRANT_PATTERN}((?: (?:<\d+>|(?:{filler})\b))++)")
    )
    identifiers = F.lit([f"grants:{licence}" for licence in LICENCE_NAME_PATTERNS])
    indices = F.when(
        sentence.rlike(GRANT_PATTERN),
        F.regexp_extract_all(F.array_join(licence_lists, ""), F.lit(r"\d+"), 0),
    )
    return F.transform(indices, lambda index: identifiers[index.cast("int")])


def _apply_rules(identifiers: Column, rules: Sequence[tuple[str, str]]) -> Column:
    def step_to_regex(step: str) -> str:
        name = re.escape(step.rstrip("?")).replace(r"\*", "([^>]+)")
        return f"(?:<{name}>){'?' * step.endswith('?')}"

    def apply_rule(sequence: Column, rule: tuple[str, str]) -> Column:
        licence, steps = rule
        pattern = "".join(
            step_to_regex(step) for step in steps.split() if step != _WILDCARD
        )
        return F.regexp_replace(sequence, pattern, f"[{licence.replace('*', '$1')}]")

    def append_restriction(licence: Column) -> Column:
        return F.regexp_replace(
            licence, "^(?!CC-BY-NC|All-Rights-Reserved).+", f"$0 WITH {RESTRICTION}"
        )

    sequence = F.concat(F.lit("<"), F.array_join(identifiers, "><"), F.lit(">"))
    # A list of copyright holders counts as one reservation if any of them reserves their rights.
    sequence = F.regexp_replace(
        sequence, "<reserved>(?:<copyright>|<reserved>)++", "<reserved>"
    )
    licences = F.array_distinct(
        F.regexp_extract_all(
            reduce(apply_rule, rules, sequence), F.lit(r"\[([^\]]+)\]")
        )
    )
    is_restricted = F.array_contains(identifiers, RESTRICTION)
    return let(
        licences,
        lambda matched: F.when(
            is_restricted, F.transform(matched, append_restriction)
        ).otherwise(matched),
    )
