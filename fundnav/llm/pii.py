"""Replace PII with format-preserving pseudonyms in a single projection, with no shuffle or Python UDFs."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundnav.llm.feistel import let
from fundnav.llm.frames import named, pack_rows, unpack_rows
from fundnav.llm.pii_formats import (
    MARKER_PATTERN,
    PII_KINDS,
    MARKERS,
    PiiKind,
    find_all,
    replace_matches,
)

# Every PII kind contains one of these characters, so texts without them can be skipped.
_PREFILTER_PATTERN = "[0-9@]"

# Appended to marker characters already present in the input, to distinguish them from inserted markers.
_ESCAPE = "\ufdd0"

# Number of characters needed to cover any checksummed value plus enough trailing context to detect its end.
_CHECKSUM_WINDOW_LENGTH = 72


def _regex_union(patterns: Iterable[str]) -> str:
    return "|".join(dict.fromkeys(patterns)) or "(?!)"


def _mark_checksum_matches(text: Column, checksum_kinds: Sequence[PiiKind]) -> Column:
    """Insert the PII kind's marker before each value with a valid checksum. Candidates may overlap."""
    start_pattern = rf"(?={_regex_union(kind.pattern for kind in checksum_kinds)})(?=(.{{1,{_CHECKSUM_WINDOW_LENGTH}}}))."

    def mark_first_character(lookahead: Column) -> Column:
        candidates = [
            F.regexp_substr(lookahead, F.lit(f"^(?:{kind.pattern})"))
            for kind in checksum_kinds
        ]
        markers = [
            F.when(kind.checksum(candidate), marker)
            for kind, candidate, marker in zip(checksum_kinds, candidates, MARKERS)
        ]
        return F.concat(F.coalesce(*markers, F.lit("")), F.substring(lookahead, 1, 1))

    def insert_markers(escaped_text: Column) -> Column:
        marked_starts = F.transform(
            F.regexp_extract_all(escaped_text, F.lit(start_pattern), 1),
            mark_first_character,
        )
        return let(
            marked_starts,
            lambda replacements: F.when(
                F.size(replacements) > 0,
                replace_matches(escaped_text, start_pattern, replacements),
            ).otherwise(escaped_text),
        )

    return let(F.regexp_replace(text, MARKER_PATTERN, f"$0{_ESCAPE}"), insert_markers)


def _strip_markers(text: Column) -> Column:
    return F.regexp_replace(
        text, f"{MARKER_PATTERN}(?!{_ESCAPE})|(?<={MARKER_PATTERN}){_ESCAPE}", ""
    )


def _build_finding(value: Column, key: str, kinds: Sequence[PiiKind]) -> Column:
    """Return a (kind, pseudonym) struct for the first PII kind the value is valid for, or null if there is none."""
    patterns_by_kind = defaultdict(list)
    candidates = []
    for kind in kinds:
        patterns_by_kind[kind.name, kind.pseudonym].append(kind.pattern)
    for (name, pseudonym_fn), patterns in patterns_by_kind.items():
        pseudonym = F.when(
            value.rlike(f"^(?:{_regex_union(patterns)})$"),
            pseudonym_fn(value, F.lit(f"{key}|{name}|")),
        )
        candidates.append(
            F.struct(F.lit(name).alias("kind"), pseudonym.alias("pseudonym"))
        )
    return F.get(
        F.filter(
            F.array(*candidates), lambda candidate: F.isnotnull(candidate["pseudonym"])
        ),
        0,
    )


def pseudonymize(
    docs: DataFrame,
    key: str,
    kinds: Sequence[PiiKind] = PII_KINDS,
    text_column: str = "text",
) -> DataFrame:
    """Add the ``pseudonymized`` text and ``findings``, an array of (kind, pseudonym) structs in order of occurrence.

    Each valid value is replaced with another valid value of the same kind and format, using a Feistel permutation
    keyed by ``key``. For a given key, equal values get equal pseudonyms across documents and runs. Values that fail
    validation, such as 30 February or the IP address 300.1.1.1, are left unchanged. In a sequence of digit groups,
    every span that could be a card number or IBAN is validated, so an adjacent year or amount is not treated as part
    of it.

    Anyone with the key can reverse the permutation, and the key appears in the query plan, so treat event logs as
    secrets too. Null text stays null and has no findings. Texts and values of any length are processed in linear time
    without truncation. Rows are processed independently, including duplicates, and empty input returns no rows.
    """
    if not key or not kinds:
        raise ValueError("Pseudonyms need a key and at least one kind of value.")
    checksum_kinds = [kind for kind in kinds if kind.checksum]
    text = F.col("text")
    marker_by_kind = dict(zip(checksum_kinds, MARKERS))
    pattern = _regex_union(
        f"{marker_by_kind.get(kind, '')}(?:{kind.pattern})" for kind in kinds
    )
    rows = pack_rows(docs, text=named(text_column)).withColumn(
        "marked",
        F.when(
            text.rlike(_PREFILTER_PATTERN), _mark_checksum_matches(text, checksum_kinds)
        ),
    )
    rows = rows.withColumn(
        "values",
        F.coalesce(
            F.transform(find_all(F.col("marked"), pattern), _strip_markers), F.array()
        ),
    )
    rows = rows.withColumn(
        "findings",
        F.transform("values", lambda value: _build_finding(value, key, kinds)),
    )
    replacements = F.zip_with(
        "findings",
        "values",
        lambda finding, value: F.coalesce(finding["pseudonym"], value),
    )
    pseudonymized_text = _strip_markers(
        replace_matches(F.col("marked"), pattern, replacements)
    )
    return unpack_rows(
        rows,
        pseudonymized=F.when(F.size("values") > 0, pseudonymized_text).otherwise(text),
        findings=F.filter("findings", F.isnotnull),
    )
