"""Validate feed rows for each table and assign a reason to every rejected row.

Two rules can't be checked row by row: a file may contain only one version of a key, and a foreign key must have
a parent row. Both are evaluated on distinct keys, producing one key list per rule. Lists measured to be small are
broadcast. Large ones are converted to row bitmaps, so the feed's wide rows are shuffled at most once regardless of
the number of rules, and a load shuffles only those that may be rejected. Any preliminary computation for a rule
uses a narrow projection of the feed's positions, ids and numeric values, so the number of feed scans doesn't
increase as the tables grow.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from orderloom.functions.conversions import cast_to_schema
from orderloom.functions.numbers import IntegerCastRule
from orderloom.functions.rows import all_not_null, hash_columns
from orderloom.operators.joins import (
    salted_join,
    with_possible_match,
    filter_by_key_range,
)
from orderloom.operators.marks import build_row_bitmaps, with_bitmap_flags
from orderloom.operators.merge import get_unmatched_rows
from orderloom.operators.reduce import (
    deduplicate_within_files,
    get_last_per_key,
    union_all,
)
from orderloom.operators.sizing import is_broadcastable
from orderloom.plans.layout import FileSplit, split_files
from orderloom.plans.mapping import (
    FACT_MAPPINGS,
    LINE_INTEGER_RULES,
    TABLE_MAPPINGS,
    TableMapping,
)
from orderloom.schema import FEED_COLUMNS, POSITION_COLUMNS, TABLES, UNCONVERTED
from orderloom.sources.warehouse import Snapshot
from orderloom.threads import parallel_map, once_per_key
from orderloom.workspace import materialize, stage, with_size_statistics

NULL_KEY = "null_key"
BAD_NUMBER = "bad_number"
CONFLICT = "conflict"
MISSING_PARENT = "missing_parent"


@dataclass(frozen=True)
class KeyCheck:
    """A constraint on a feed id column: either a conflict check in ``table`` or a foreign key check against it."""

    reason: str
    column: str
    table: str

    @property
    def flag(self) -> str:
        """The name of the boolean column that flags violations of this check."""
        return f"{self.reason}_{self.column}"

    @property
    def on(self) -> list[str]:
        return ["id", "file_name"] if self.reason == CONFLICT else ["id"]

    def id(self, df: DataFrame) -> Column:
        """Return the checked column as a bigint, with null for invalid ids."""
        if dict(df.dtypes)[self.column] == "bigint":
            return col(self.column)
        return _convert_to_integer(
            next(rule for rule in LINE_INTEGER_RULES if rule.column == self.column)
        )


def held_table(name: str) -> str:
    return f"held_{name}"


def build_conflict_checks(table: TableMapping) -> list[KeyCheck]:
    return [KeyCheck(CONFLICT, table.key[0], table.name)] if table.lookup else []


def build_parent_checks(*tables: TableMapping) -> list[KeyCheck]:
    references = {
        column: parent
        for table in tables
        for column, parent in table.references.items()
    }
    return [
        KeyCheck(MISSING_PARENT, column, parent)
        for column, parent in references.items()
    ]


def get_distinct_rows_per_file(feed_df: DataFrame, table: TableMapping) -> DataFrame:
    """Return a table's distinct rows in each file, excluding rows with a null key or lookup text."""
    return deduplicate_within_files(
        _filter_complete_rows(feed_df, table), table.columns
    )


def aggregate_keys_per_file(feed_df: DataFrame, table: TableMapping) -> DataFrame:
    """Return one row per file and key of a lookup table. Its values are meaningless if ``disagree`` flags a conflict."""
    values_struct = f"struct({', '.join(table.values)})"
    aggregated_df = (
        _filter_complete_rows(feed_df, table)
        .groupBy(*table.key, "file_name")
        .agg(
            expr("min(row_no) AS row_no"),
            expr(f"min({values_struct}) AS least"),
            expr(f"max({values_struct}) AS greatest"),
        )
    )
    return aggregated_df.selectExpr(
        *POSITION_COLUMNS, *table.key, "least.*", "least != greatest AS disagree"
    )


def find_file_conflicts(feed_df: DataFrame, table: TableMapping) -> DataFrame:
    """Return the key and ``file_name`` of each conflict within a file, comparing hashes to avoid shuffling the values."""
    hashes_df = _filter_complete_rows(feed_df, table).select(
        *table.key, "file_name", hash_columns(table.values).alias("version")
    )
    keys_df = hashes_df.groupBy(*table.key, "file_name").agg(
        expr("min(version) != max(version) AS disagree")
    )
    return keys_df.filter("disagree").drop("disagree")


def get_candidates_per_file(feed_df: DataFrame, table: TableMapping) -> DataFrame:
    """Return the row each file would store for each id if loaded on its own, ignoring foreign keys."""
    if table.lookup:
        return (
            aggregate_keys_per_file(feed_df, table)
            .filter("NOT disagree")
            .drop("disagree")
        )
    return get_last_per_key(
        get_distinct_rows_per_file(feed_df, table),
        [*table.key, "file_name"],
        ["row_no"],
    )


def get_candidate_rows(feed_df: DataFrame, table: TableMapping) -> DataFrame:
    """Return the rows a table would accept if all their parents existed, each with its effective feed position."""
    if table.lookup:
        return get_candidates_per_file(feed_df, table)
    return (
        _select_fact_candidates(_extract_fact_columns(feed_df), table)
        if table in FACT_MAPPINGS
        else get_distinct_rows_per_file(feed_df, table).drop("copies")
    )


class FeedValidator:
    """Validate one feed. Results shared by several tables are computed once, even across threads.

    ``get_parent_ids`` returns a table's distinct ids after its own load; it may block until that load finishes.
    ``held_snapshot`` supplies the ``held_<table>`` rows from earlier feeds, which are accepted once their parents exist.
    ``loaded`` names the tables that have already loaded this feed, for which only rejected rows are still needed.
    """

    def __init__(
        self,
        feed_df: DataFrame,
        get_parent_ids: Callable[[str], DataFrame],
        held_snapshot: Snapshot | None = None,
        scratch: str | None = None,
        loaded: Collection[str] = (),
    ):
        self.feed = cast_to_schema(feed_df, {})
        self.offers = once_per_key(self._stage_offers)
        self.revisited = once_per_key(self._split_held)
        self._base = held_snapshot
        self._loaded = loaded
        self._held = [
            name
            for name in TABLE_MAPPINGS
            if held_snapshot and held_snapshot.has(held_table(name))
        ]
        self._facts = _extract_fact_columns(self.feed)
        self._staged = once_per_key(lambda _: stage(self._facts, scratch))
        self._scratch = scratch
        self._parent_ids = once_per_key(
            lambda parent: get_parent_ids(parent).toDF("id")
        )
        self._conflicts = once_per_key(self._find_conflicts)
        self._absent_ids = once_per_key(self._find_absent_ids)
        self._marks = once_per_key(self._mark_offenders)
        self._sound_rows = once_per_key(self._find_sound_rows)

    def against(self, snapshot: Snapshot) -> FeedValidator:
        """Return a validator using the parents and held rows of ``snapshot``, sharing results that depend only on the feed."""
        validator = FeedValidator(
            self.feed,
            lambda parent: snapshot.read(parent).select(TABLES[parent].id_column),
            snapshot,
            self._scratch,
        )
        validator.offers, validator._conflicts, validator._staged = (
            self.offers,
            self._conflicts,
            self._staged,
        )
        return validator

    def prepare(self, table_names: Iterable[str]) -> None:
        """Stage the given lookup tables' per-file aggregates in parallel. This doesn't wait for parent tables."""
        parallel_map(
            self.feed.sparkSession,
            self.offers,
            [name for name in table_names if TABLE_MAPPINGS[name].lookup],
        )

    def stage_facts(self) -> DataFrame:
        """Stage the feed's narrow projection once. Order lines and deliveries are then also read from it."""
        self._facts = self._staged(None)
        return self._facts

    def accepted(self, name: str) -> DataFrame:
        """Return the rows a table accepts, each with its effective feed position."""
        return self._sound_rows(name).filter("NOT orphan").drop("orphan")

    def waiting(self, name: str) -> DataFrame:
        """Return otherwise valid rows that are missing a parent, including those from the ``revisited`` files."""
        orphans_df = self._sound_rows(name).filter("orphan").drop("orphan")
        # Deduplicate, since a rerun delivers the held rows again.
        return orphans_df.distinct() if name in self._held else orphans_df

    def verdicts(
        self, table_names: Iterable[str], with_missing_parents: bool = True
    ) -> DataFrame:
        """Return the feed with a column named after each table, containing the row's rejection reason or null."""
        checks, reasons = _build_validation_rules(table_names, with_missing_parents)
        return self.flagged_feed(checks).withColumns(reasons)

    def rejected(
        self, table_names: Collection[str], with_missing_parents: bool = True
    ) -> DataFrame:
        """Return one row per table and rejected feed row, with ``table_name``, ``reason`` and the feed's columns."""
        stack_args = ", ".join(f"'{name}', {name}" for name in table_names)
        checks, reasons = _build_validation_rules(table_names, with_missing_parents)
        flagged_df, bitmaps = self._flagged_by_short_lists(self.feed, checks)
        # A false positive flag can only add a reason, so this prefilter keeps every rejected row.
        possibly_rejected_df = self._suspected(flagged_df, bitmaps).filter(
            coalesce(*reasons.values()).isNotNull()
        )
        return (
            _with_exact_check_flags(possibly_rejected_df, bitmaps)
            .withColumns(reasons)
            .selectExpr(
                f"stack({len(table_names)}, {stack_args}) AS (table_name, reason)",
                *POSITION_COLUMNS,
                *FEED_COLUMNS,
                UNCONVERTED,
            )
            .filter("reason IS NOT NULL")
        )

    def flagged_feed(self, checks: Iterable[KeyCheck]) -> DataFrame:
        """Return the feed with each check's ``flag`` column."""
        return _with_exact_check_flags(*self._flagged_by_short_lists(self.feed, checks))

    def _flagged_by_position(
        self, df: DataFrame, checks: Iterable[KeyCheck]
    ) -> DataFrame:
        """Add each check's ``flag``. May scan ``df`` twice so that only possible violations are shuffled."""
        df, bitmaps = self._flagged_by_short_lists(df, checks)
        if not bitmaps:
            return df
        df = self._suspected(df, bitmaps)
        is_possible_violation = reduce(or_, (col(check.flag) for check in bitmaps))
        return df.filter(~is_possible_violation).unionByName(
            _with_exact_check_flags(df.filter(is_possible_violation), bitmaps)
        )

    def _flagged_by_short_lists(
        self, df: DataFrame, checks: Iterable[KeyCheck]
    ) -> tuple[DataFrame, dict[KeyCheck, DataFrame]]:
        """Return ``df`` with flags for the checks with broadcastable key lists, and row bitmaps for the other checks."""
        checks = list(dict.fromkeys(checks))
        bitmaps = dict(
            zip(checks, parallel_map(self.feed.sparkSession, self._marks, checks))
        )
        df = self._flagged(df, [check for check in checks if bitmaps[check] is None])
        return df, {
            check: bitmaps[check] for check in checks if bitmaps[check] is not None
        }

    def _suspected(self, df: DataFrame, checks: Iterable[KeyCheck]) -> DataFrame:
        """Add each check's ``flag`` without a shuffle, allowing a few false positives but no false negatives."""
        for check in checks:
            df = with_possible_match(
                df, check.id(df), self._offenders(check).select("id"), check.flag
            )
        return df

    def _flagged(
        self, df: DataFrame, checks: Iterable[KeyCheck], origin: DataFrame | None = None
    ) -> DataFrame:
        """Add each check's ``flag`` by joining its key list. Skewed keys are detected in ``origin`` (default: ``df``)."""
        flagged_df = df
        origin = df if origin is None else origin
        for check in checks:
            if self._has_few_parents(check):
                keys_df = self._parent_ids(check.table)
                violation_expr = "listed IS NULL AND id IS NOT NULL"
            else:
                keys_df = self._offenders(check)
                violation_expr = "listed IS NOT NULL"
            joined_df = salted_join(
                flagged_df.withColumn("id", check.id(df)),
                keys_df.selectExpr("*", "true AS listed"),
                check.on,
                spread_by=list(POSITION_COLUMNS),
                keys_from=origin.withColumn("id", check.id(origin)),
            )
            flagged_df = joined_df.selectExpr(
                *flagged_df.columns, f"{violation_expr} AS {check.flag}"
            )
        return flagged_df

    def _mark_offenders(self, check: KeyCheck) -> DataFrame | None:
        """Return bitmaps of the feed rows that violate a check, or None if its key list can be broadcast."""
        if self._has_few_parents(check) or is_broadcastable(self._offenders(check)):
            return None
        possible_violations_df = self._suspected(self.stage_facts(), [check]).filter(
            check.flag
        )
        ids_df = possible_violations_df.select(
            *POSITION_COLUMNS, col(check.column).alias("id")
        )
        violations_df = salted_join(
            ids_df, self._offenders(check), check.on, "left_semi", spread_by="row_no"
        )
        return materialize(build_row_bitmaps(violations_df), self._scratch)

    def _has_few_parents(self, check: KeyCheck) -> bool:
        """Return whether the parent ids can be broadcast directly, which avoids computing the missing ids."""
        return check.reason == MISSING_PARENT and is_broadcastable(
            self._parent_ids(check.table)
        )

    def _offenders(self, check: KeyCheck) -> DataFrame:
        return (
            self._conflicts(check.table)
            if check.reason == CONFLICT
            else self._absent_ids(check.table)
        )

    def _stage_offers(self, name: str) -> DataFrame:
        return stage(
            aggregate_keys_per_file(self.feed, TABLE_MAPPINGS[name]), self._scratch
        )

    def _find_conflicts(self, name: str) -> DataFrame:
        if name in self._loaded:
            return materialize(
                find_file_conflicts(self.feed, TABLE_MAPPINGS[name]).toDF(
                    "id", "file_name"
                ),
                self._scratch,
            )
        conflicts_df = (
            self.offers(name)
            .filter("disagree")
            .select(*TABLE_MAPPINGS[name].key, "file_name")
        )
        return with_size_statistics(conflicts_df.toDF("id", "file_name"), self._scratch)

    def _find_absent_ids(self, parent: str) -> DataFrame:
        sources = [(self.stage_facts(), build_parent_checks(*TABLE_MAPPINGS.values()))]
        sources += [
            (
                self._base.read(held_table(name)),
                build_parent_checks(TABLE_MAPPINGS[name]),
            )
            for name in self._held
        ]
        reference_dfs = []
        for df, checks in sources:
            if foreign_keys := [
                check.column for check in checks if check.table == parent
            ]:
                reference_dfs.append(
                    df.select(explode(array(*foreign_keys)).alias("id"))
                )
        referenced_ids_df = materialize(
            union_all(reference_dfs).filter("id IS NOT NULL").distinct(), self._scratch
        )
        parent_ids_df = filter_by_key_range(
            self._parent_ids(parent), referenced_ids_df, "id"
        )
        return materialize(
            get_unmatched_rows(referenced_ids_df, parent_ids_df, ["id"]), self._scratch
        )

    def _split_held(self, name: str) -> FileSplit | None:
        """Select held-row files to reprocess: those with a row whose parents now exist, or that this feed may duplicate."""
        if name not in self._held:
            return None
        checks = build_parent_checks(TABLE_MAPPINGS[name])
        incoming_files_df = self.stage_facts().select("file_name").distinct()

        def find_affected_files(held_df: DataFrame) -> DataFrame:
            file_status_df = (
                self._flagged(held_df, checks)
                .selectExpr("file_path", "file_name", _build_orphan_expr(checks))
                .distinct()
            )
            joined_df = file_status_df.join(
                incoming_files_df.withColumn("again", lit(True)), "file_name", "left"
            )
            return joined_df.filter("again OR NOT orphan")

        return split_files(self._base, held_table(name), find_affected_files)

    def _find_sound_rows(self, name: str) -> DataFrame:
        """Return the rows that pass all non-foreign-key rules, flagging those with a missing parent as ``orphan``."""
        table = TABLE_MAPPINGS[name]
        checks = build_parent_checks(table)
        facts_df = self._facts
        if table.lookup:
            source_dfs = [
                self._flagged(self.offers(name).filter("NOT disagree"), checks)
            ]
        elif table.repeats_count:
            source_dfs = [
                self._flagged_by_position(
                    _select_fact_candidates(facts_df, table), checks
                )
            ]
        elif table in FACT_MAPPINGS:
            source_dfs = [
                self._flagged(
                    _select_fact_candidates(facts_df, table), checks, origin=facts_df
                )
            ]
        else:
            source_dfs = [get_distinct_rows_per_file(self.feed, table)]
        if held_split := self.revisited(name):
            source_dfs.append(self._flagged(held_split.read(), checks))
        return union_all(
            df.selectExpr(*POSITION_COLUMNS, *table.columns, _build_orphan_expr(checks))
            for df in source_dfs
        )


def _build_validation_rules(
    table_names: Iterable[str], with_missing_parents: bool
) -> tuple[list[KeyCheck], dict[str, Column]]:
    """Return the tables' key checks, and a rejection reason expression per table that reads the checks' flags."""
    checks, reasons = [], {}
    for table in (TABLE_MAPPINGS[name] for name in table_names):
        table_checks = build_conflict_checks(table) + (
            build_parent_checks(table) if with_missing_parents else []
        )
        checks += table_checks
        reasons[table.name] = _rejection_reason(table, table_checks)
    return checks, reasons


def _with_exact_check_flags(
    df: DataFrame, bitmaps: Mapping[KeyCheck, DataFrame]
) -> DataFrame:
    """Set each check's ``flag`` for exactly the rows in its bitmaps."""
    bitmaps_by_flag = {check.flag: bitmap_df for check, bitmap_df in bitmaps.items()}
    return (
        with_bitmap_flags(df.drop(*bitmaps_by_flag), bitmaps_by_flag)
        if bitmaps_by_flag
        else df
    )


def _build_orphan_expr(checks: Iterable[KeyCheck]) -> str:
    return f"{' OR '.join(check.flag for check in checks) or 'false'} AS orphan"


def _extract_fact_columns(feed_df: DataFrame) -> DataFrame:
    """Select positions, ids, delivery times, order line values cast to integers, and a bad-number flag per fact table."""
    columns = {
        name: col(name)
        for table in FACT_MAPPINGS
        for name in (*POSITION_COLUMNS, "store_id", *table.columns)
    }
    columns.update(
        {rule.column: _convert_to_integer(rule) for rule in LINE_INTEGER_RULES}
    )
    columns.update(
        {
            f"bad_in_{table.name}": _has_conversion_error(table)
            | _has_bad_number(table)
            for table in FACT_MAPPINGS
        }
    )
    return feed_df.select(*[value.alias(name) for name, value in columns.items()])


def _select_fact_candidates(facts_df: DataFrame, table: TableMapping) -> DataFrame:
    valid_df = facts_df.filter(all_not_null(table.required_key)).filter(
        f"NOT bad_in_{table.name}"
    )
    return (
        valid_df
        if table.repeats_count
        else deduplicate_within_files(valid_df, table.columns)
    ).select(*POSITION_COLUMNS, *table.columns)


def _filter_complete_rows(feed_df: DataFrame, table: TableMapping) -> DataFrame:
    complete_df = feed_df.filter(
        all_not_null(
            [*table.required_key, table.lookup.text]
            if table.lookup
            else table.required_key
        )
    )
    return (
        complete_df.filter(~_has_conversion_error(table))
        if UNCONVERTED in feed_df.columns
        else complete_df
    )


def _convert_to_integer(rule: IntegerCastRule) -> Column:
    """Cast a numeric order line field to an integer, parsing its raw text if the source value exceeds double precision."""
    return coalesce(rule.value(), rule.value_of_text(col(UNCONVERTED)[rule.column]))


def _has_conversion_error(table: TableMapping) -> Column:
    """Check whether conversion failed for any value the table depends on, excluding numeric order line fields."""
    quoted_names = ", ".join(f"'{name}'" for name in table.converted_columns)
    return expr(
        f"{UNCONVERTED} IS NOT NULL AND arrays_overlap(map_keys({UNCONVERTED}), array({quoted_names}))"
    )


def _has_bad_number(table: TableMapping) -> Column:
    raw_text_by_rule = {rule: col(UNCONVERTED)[rule.column] for rule in table.numbers}
    invalid_conditions = (
        rule.is_bad() | (text.isNotNull() & rule.value_of_text(text).isNull())
        for rule, text in raw_text_by_rule.items()
    )
    return reduce(or_, invalid_conditions, lit(False))


def _rejection_reason(table: TableMapping, checks: Iterable[KeyCheck]) -> Column:
    """Return the first rule a flagged row violates, or null if it is valid or is dropped for having no lookup text."""
    reason = when(_has_conversion_error(table), BAD_NUMBER).when(
        ~all_not_null(table.required_key), NULL_KEY
    )
    reason = reason.when(_has_bad_number(table), BAD_NUMBER)
    for check in checks:
        reason = reason.when(col(check.flag), check.reason)
    if not table.lookup:
        return reason
    return when(
        coalesce(table.lookup.text, col(UNCONVERTED)[table.lookup.text]).isNotNull(),
        reason,
    )
