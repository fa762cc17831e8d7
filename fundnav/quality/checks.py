"""Declarative data quality checks. A check passes when it finds no offenders (violating rows or values).

All checks of the same type are evaluated together, so a table that passes is scanned at most three times: for row
checks, foreign keys and duplicates. Orphan rows are fetched in the same scan as the row checks.
"""

import operator
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundnav.functions.keys import surrogate_key
from fundnav.functions.money import sum_if
from fundnav.functions.nulls import all_not_null
from fundnav.operators.joins import union_all
from fundnav.operators.membership import semi_join
from fundnav.session import (
    Result,
    map_concurrently,
    fits_broadcast,
    materialize,
    create_small_df,
)

Tables = Mapping[str, DataFrame]

CHECK_IDENTITY = ["table_name", "check_name", "column_name"]
ALL_COLUMNS = "*"

_CHECK_ID = "_check"
_IDENTITY_SCHEMA = ", ".join(f"{name} string" for name in CHECK_IDENTITY)
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


class ChecksFailed(Exception):
    """Raised when data fails required checks."""


@dataclass(frozen=True, eq=False)
class Check(ABC):
    table: str
    name: str
    column: str

    @property
    def identity(self) -> tuple[str, str, str]:
        return self.table, self.name, self.column

    @classmethod
    @abstractmethod
    def find(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        """Return one row per failure, with the check ID as ``_check`` and the ``offender`` as JSON."""

    @classmethod
    def count(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        """Return the failure ``count`` of each failing ``_check``, and its table's ``row_count`` if available."""
        return (
            cls.find(tables, checks)
            .groupBy(_CHECK_ID)
            .count()
            .withColumn("row_count", F.lit(None).cast("long"))
        )


@dataclass(frozen=True, eq=False)
class QueryCheck(Check):
    """Fails for each row that a query returns."""

    query: Callable[[Tables], DataFrame]

    @classmethod
    def find(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        return union_all(
            _to_offenders(check.query(tables), F.lit(check_id))
            for check_id, check in checks.items()
        )


@dataclass(frozen=True, eq=False)
class RowCheck(Check):
    """Fails for each row that matches a condition."""

    fails: Column

    @classmethod
    def find(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        def select_offenders(df: DataFrame, table_checks: dict[int, Self]) -> DataFrame:
            failed_ids = F.array_compact(
                F.array(
                    *[
                        F.when(check.fails, check_id)
                        for check_id, check in table_checks.items()
                    ]
                )
            )
            fails_any = reduce(
                operator.or_, [check.fails for check in table_checks.values()]
            )
            return _to_offenders(df.filter(fails_any), F.explode(failed_ids))

        return _search_per_table(tables, checks, select_offenders)


@dataclass(frozen=True, eq=False)
class RelationshipCheck(Check):
    """Fails for each row whose non-null foreign key is missing from a parent column of the same type."""

    parent_table: str
    parent_column: str

    @classmethod
    def count(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        """Count orphan rows per check. Null keys are counted too, so the key counts sum to the table's row count."""
        return (
            cls._key_counts(tables, checks)
            .groupBy(_CHECK_ID)
            .agg(
                sum_if(F.col("_is_missing"), "count").alias("count"),
                F.sum("count").alias("row_count"),
            )
        )

    @classmethod
    def find(cls, tables: Tables, checks: dict[int, Self | RowCheck]) -> DataFrame:
        """Fetch full rows for failing checks only, sharing the scan with row checks on the same tables.

        Row check failures pass through the lookup with a null key. If the lookup is too large to broadcast, row checks
        use a separate scan so that their offenders are never shuffled.
        """
        row_checks = {
            check_id: check
            for check_id, check in checks.items()
            if isinstance(check, RowCheck)
        }
        if not (key_checks := _exclude_checks(checks, row_checks)):
            return RowCheck.find(tables, row_checks)
        missing_keys = materialize(cls._missing_keys(tables, key_checks).drop("count"))
        failed_checks = _get_referenced_checks(missing_keys, key_checks)
        failed_tables = {check.table for check in failed_checks.values()}
        shared_scan_checks = {
            check_id: check
            for check_id, check in row_checks.items()
            if check.table in failed_tables
        }
        null_keys = [(check_id, None) for check_id in shared_scan_checks]
        lookup_keys = missing_keys.union(
            create_small_df(
                missing_keys.sparkSession, null_keys, f"{_CHECK_ID} int, _key string"
            )
        )
        if not fits_broadcast(lookup_keys):
            shared_scan_checks, lookup_keys = {}, missing_keys

        def select_offenders(
            df: DataFrame, table_checks: dict[int, Check]
        ) -> DataFrame:
            return semi_join(cls._keys(df, table_checks), lookup_keys).select(
                _CHECK_ID, _to_offender_json(df.columns)
            )

        remaining_offenders = RowCheck.find(
            tables, _exclude_checks(row_checks, shared_scan_checks)
        )
        return union_all(
            [
                _search_per_table(
                    tables, failed_checks | shared_scan_checks, select_offenders
                ),
                remaining_offenders,
            ]
        )

    @staticmethod
    def _keys(df: DataFrame, checks: dict[int, Check]) -> DataFrame:
        """Explode each row into one row per non-null foreign key (as ``_key``) and one per failed row check."""
        keys = [
            F.when(F.col(_CHECK_ID) == check_id, F.expr(f"string(`{check.column}`)"))
            for check_id, check in checks.items()
            if not isinstance(check, RowCheck)
        ]
        check_ids = _explode_checks(
            checks,
            lambda check: (
                check.fails
                if isinstance(check, RowCheck)
                else all_not_null(check.column)
            ),
        )
        return df.select("*", check_ids).withColumn("_key", F.coalesce(*keys))

    @classmethod
    def _missing_keys(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        return cls._key_counts(tables, checks).filter("_is_missing").drop("_is_missing")

    @classmethod
    def _key_counts(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        """Count all foreign keys of a table in one scan and match them to parent keys, which are shuffled only once."""
        check_ids_by_parent = defaultdict(list)
        for check_id, check in checks.items():
            check_ids_by_parent[check.parent_table, check.parent_column].append(
                check_id
            )
        # Each parent column is identified by the ID of its first check and has one counter slot per check.
        parent_slots = {
            check_id: (ids[0], slot)
            for ids in check_ids_by_parent.values()
            for slot, check_id in enumerate(ids)
        }
        columns = ["_parent", "_slot", "_key"]

        def stack_foreign_keys(
            df: DataFrame, table_checks: dict[int, Self]
        ) -> DataFrame:
            entries = [
                (
                    *map(F.lit, parent_slots[check_id]),
                    F.expr(f"string(`{check.column}`)"),
                )
                for check_id, check in table_checks.items()
            ]
            return df.select(
                F.stack(F.lit(len(table_checks)), *chain(*entries)).alias(*columns)
            )

        parent_keys = [
            tables[table]
            .selectExpr(str(ids[0]), "int(NULL)", f"string(`{column}`)")
            .toDF(*columns)
            for (table, column), ids in check_ids_by_parent.items()
        ]
        keys = union_all(
            [_search_per_table(tables, checks, stack_foreign_keys), *parent_keys]
        )
        counters = [
            F.count_if(F.col("_slot") == slot)
            for slot in range(max(map(len, check_ids_by_parent.values())))
        ]
        key_counts = keys.groupBy("_parent", "_key").agg(
            F.array(*counters).alias("_counts"),
            F.bool_or(F.isnull("_slot")).alias("_is_valid"),
        )
        is_missing = (all_not_null("_key") & ~F.col("_is_valid")).alias("_is_missing")
        referenced_keys = key_counts.select(
            "*", F.posexplode("_counts").alias("_slot", "count")
        ).filter(F.col("count") > 0)
        check_ids = F.coalesce(
            *[
                F.when(F.col("_parent") == ids[0], F.lit(ids))
                for ids in check_ids_by_parent.values()
            ]
        )
        return referenced_keys.select(
            F.get(check_ids, "_slot").alias(_CHECK_ID), "_key", "count", is_missing
        )


@dataclass(frozen=True, eq=False)
class UniquenessCheck(Check):
    """Fails for each duplicated combination of values."""

    columns: Sequence[str]
    nulls_pass: bool

    @property
    def _hash(self) -> Column:
        """Hash of the checked values. A combination hashes like its surrogate key, so checks on both share one hash."""
        value = (
            F.col(f"`{self.column}`")
            if self.nulls_pass
            else surrogate_key(*self.columns)
        )
        hashed = F.xxhash64(F.lit(self.table), value)
        return F.when(value.isNotNull(), hashed) if self.nulls_pass else hashed

    @classmethod
    def find(cls, tables: Tables, checks: dict[int, Self]) -> DataFrame:
        """Shuffle each row's distinct hashes in one scan per table, then compare values only for duplicate hashes."""

        def with_hashes(
            df: DataFrame, table_checks: dict[int, Self]
        ) -> tuple[DataFrame, list[Column]]:
            # Spark eliminates common subexpressions in a projection, but recomputes them inside a generator.
            hash_exprs = {
                f"_hash_{check_id}": check._hash
                for check_id, check in table_checks.items()
            }
            return df.withColumns(hash_exprs), [F.col(name) for name in hash_exprs]

        def explode_hashes(df: DataFrame, table_checks: dict[int, Self]) -> DataFrame:
            df, columns = with_hashes(df, table_checks)
            distinct_hashes = F.array(*_nullify_duplicate_values(columns))
            return df.select(
                F.lit(min(table_checks)).alias(_CHECK_ID),
                F.explode(distinct_hashes).alias("_hash"),
            )

        duplicate_hashes = materialize(
            _find_duplicates(
                _search_per_table(tables, checks, explode_hashes).filter(
                    all_not_null("_hash")
                )
            ).drop("count")
        )
        candidate_tables = {
            check.table
            for check in _get_referenced_checks(duplicate_hashes, checks).values()
        }
        candidate_checks = {
            check_id: check
            for check_id, check in checks.items()
            if check.table in candidate_tables
        }

        def select_candidate_values(
            df: DataFrame, table_checks: dict[int, Self]
        ) -> DataFrame:
            df, columns = with_hashes(df, table_checks)
            pairs = chain(*zip(map(F.lit, table_checks), columns))
            hashed = df.select(
                "*", F.stack(F.lit(len(table_checks)), *pairs).alias(_CHECK_ID, "_hash")
            )
            candidates = semi_join(hashed, duplicate_hashes.select("_hash"))
            values = [
                F.when(F.col(_CHECK_ID) == check_id, _to_offender_json(check.columns))
                for check_id, check in table_checks.items()
            ]
            return candidates.select(_CHECK_ID, F.coalesce(*values).alias("offender"))

        duplicates = _find_duplicates(
            _search_per_table(tables, candidate_checks, select_candidate_values)
        )
        offender_with_count = F.regexp_replace(
            "offender", "}$", F.format_string(',"row_count":%d}', "count")
        )
        return duplicates.select(_CHECK_ID, offender_with_count.alias("offender"))


def _search_per_table(
    tables: Tables,
    checks: dict[int, Check],
    search: Callable[[DataFrame, dict], DataFrame],
) -> DataFrame:
    """Apply ``search`` to each table and its checks and union the results. Return no offenders if there are no checks."""
    checks_by_table = defaultdict(dict)
    for check_id, check in checks.items():
        checks_by_table[check.table][check_id] = check
    if not checks_by_table:
        return create_small_df(
            _get_session(tables), [], f"{_CHECK_ID} int, offender string"
        )
    return union_all(
        search(tables[table], table_checks)
        for table, table_checks in checks_by_table.items()
    )


def _explode_checks(
    checks: dict[int, Check], predicate: Callable[[Check], Column]
) -> Column:
    """Return a generator column that emits one row per check matching ``predicate``, with its ID as ``_check``."""
    check_ids = [
        F.when(predicate(check), check_id).otherwise(-1)
        for check_id, check in checks.items()
    ]
    return F.explode(F.array_remove(F.array(*check_ids), -1)).alias(_CHECK_ID)


def _exclude_checks(
    checks: dict[int, Check], excluded: dict[int, Check]
) -> dict[int, Check]:
    return {
        check_id: check
        for check_id, check in checks.items()
        if check_id not in excluded
    }


def _get_referenced_checks(df: DataFrame, checks: dict[int, Check]) -> dict[int, Check]:
    return {
        check_id: checks[check_id]
        for check_id in sorted(df.agg(F.collect_set(_CHECK_ID)).first()[0])
    }


def _nullify_duplicate_values(columns: list[Column]) -> list[Column]:
    """Set each column to null in rows where it equals an earlier column."""
    return [
        reduce(F.nullif, columns[:position], column)
        for position, column in enumerate(columns)
    ]


def _find_duplicates(df: DataFrame) -> DataFrame:
    return df.groupBy(df.columns).count().filter(F.col("count") > 1)


def _get_session(tables: Tables) -> SparkSession:
    return next(iter(tables.values())).sparkSession


def _quote_columns(columns: Sequence[str]) -> str:
    return ", ".join(f"`{column}`" for column in columns)


def _to_offender_json(columns: Sequence[str]) -> Column:
    return F.to_json(F.expr(f"struct({_quote_columns(columns)})"), _JSON_OPTIONS).alias(
        "offender"
    )


def _to_offenders(df: DataFrame, check: Column) -> DataFrame:
    return df.select(check.alias(_CHECK_ID), _to_offender_json(df.columns))


def not_null(table: str, column: str) -> Check:
    return RowCheck(table, "not_null", column, F.isnull(column))


def accepted_values(table: str, column: str, values: list[str]) -> Check:
    """Check that a column contains only the given values. Nulls pass; use ``not_null`` to reject them."""
    return RowCheck(table, "accepted_values", column, ~F.col(column).isin(values))


def unique(table: str, column: str) -> Check:
    """Check that a column is unique, failing once per duplicated value. Nulls pass; use ``not_null`` to reject them."""
    return UniquenessCheck(table, "unique", column, [column], nulls_pass=True)


def unique_combination(table: str, columns: list[str]) -> Check:
    """Check that a composite key is unique, failing once per duplicated key. Nulls compare as equal."""
    return UniquenessCheck(
        table, "unique_combination", ALL_COLUMNS, columns, nulls_pass=False
    )


def relationships(
    table: str, column: str, parent_table: str, parent_column: str
) -> Check:
    return RelationshipCheck(
        table, "relationships", column, parent_table, parent_column
    )


def equal_row_count(table: str, other_table: str) -> Check:
    """Check that two tables have the same row count. A mismatch is one failure that reports both counts."""

    def find_count_mismatch(tables: Tables) -> DataFrame:
        combined = union_all(
            tables[name].select(F.lit(name == table).alias("is_own"))
            for name in (table, other_table)
        )
        counts = combined.agg(
            F.count_if("is_own").alias(table),
            F.count_if(~F.col("is_own")).alias(other_table),
        )
        return counts.filter(F.col(table) != F.col(other_table))

    return QueryCheck(table, "equal_row_count", ALL_COLUMNS, find_count_mismatch)


def status_column(passed: Column) -> Column:
    return F.when(passed, "pass").otherwise("fail").alias("status")


def _get_offender_finder(check: Check) -> type[Check]:
    """Return the class that fetches a check's offenders. Row and relationship checks share one, as both need full rows."""
    return RelationshipCheck if type(check) is RowCheck else type(check)


def _search_per_check_type(
    tables: Tables,
    checks: Sequence[Check],
    search: Callable[[type[Check], dict], Result],
    get_check_type: Callable[[Check], type[Check]] = type,
) -> list[Result]:
    """Assign IDs to the checks, group them by type and run ``search`` on the groups concurrently."""
    checks_by_type = defaultdict(dict)
    for check_id, check in enumerate(checks):
        checks_by_type[get_check_type(check)][check_id] = check
    return map_concurrently(
        _get_session(tables),
        lambda check_type: search(check_type, checks_by_type[check_type]),
        checks_by_type,
    )


def _build_results(
    spark: SparkSession, failures: Iterable[tuple[Check, int]]
) -> DataFrame:
    results = create_small_df(
        spark,
        [(*check.identity, count) for check, count in failures],
        f"{_IDENTITY_SCHEMA}, failures long",
    )
    return results.select("*", status_column(F.col("failures") == 0))


def find_offenders(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check failure, with the offending row or value as a JSON string in ``offender``."""
    offenders = union_all(
        _search_per_check_type(
            tables,
            checks,
            lambda check_type, group: check_type.find(tables, group),
            _get_offender_finder,
        )
    )
    identity_rows = [
        (check_id, *check.identity) for check_id, check in enumerate(checks)
    ]
    check_lookup = create_small_df(
        offenders.sparkSession, identity_rows, f"{_CHECK_ID} int, {_IDENTITY_SCHEMA}"
    )
    return offenders.join(F.broadcast(check_lookup), _CHECK_ID).select(
        *CHECK_IDENTITY, "offender"
    )


def count_offenders(offenders: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its offender count as ``failures`` and its ``status``."""
    counts = {
        row[:-1]: row[-1] for row in offenders.groupBy(CHECK_IDENTITY).count().collect()
    }
    return _build_results(
        offenders.sparkSession,
        [(check, counts.get(check.identity, 0)) for check in checks],
    )


def get_counted_tables(checks: Sequence[Check]) -> set[str]:
    """Return the tables whose row counts ``run_checks`` computes as a by-product of foreign key checks."""
    return {check.table for check in checks if isinstance(check, RelationshipCheck)}


def run_checks(
    tables: Tables, checks: Sequence[Check], with_row_count: bool = False
) -> DataFrame:
    """Count failures like ``count_offenders``, but without fetching offenders, so Spark reads only the checked columns.

    ``with_row_count`` adds a ``row_count`` column, which is null for tables not returned by ``get_counted_tables``.
    """
    count_rows = list(
        chain(
            *_search_per_check_type(
                tables,
                checks,
                lambda check_type, group: check_type.count(tables, group).collect(),
            )
        )
    )
    counts = {check_id: count for check_id, count, _ in count_rows}
    results = _build_results(
        _get_session(tables),
        [(check, counts.get(check_id, 0)) for check_id, check in enumerate(checks)],
    )
    if not with_row_count:
        return results
    row_counts = dict.fromkeys(get_counted_tables(checks), 0) | {
        checks[check_id].table: row_count
        for check_id, _, row_count in count_rows
        if row_count
    }
    row_count_map = F.create_map(*map(F.lit, chain(*row_counts.items())))
    return results.withColumn(
        "row_count", row_count_map.cast("map<string, long>")[F.col("table_name")]
    )


def count_failed(results: DataFrame) -> int:
    """Count the result rows with status ``fail``."""
    return results.filter(F.col("status") == "fail").count()
