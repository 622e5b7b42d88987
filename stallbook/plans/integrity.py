"""Validate unique, not-null and foreign key constraints in Spark, since Parquet enforces none.

The same check profiles the raw feeds and validates staging and the mart before publishing. It
evaluates any number of rules with one scan per table, one shuffle and no joins: the rows that
define a key and the rows that reference it are aggregated together by value. Partial aggregation
before the shuffle means that a hot key produces only one row per task.

Tables that are expected to be valid get a cheaper prefilter pass first, which eliminates the rules
that pass. Full violation counts are computed only for the remaining rules.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from stallbook.functions.arithmetic import aliased_exprs
from stallbook.operators.sets import row_counts, union_all
from stallbook.schema import BIGINT, INT, Frames, Table
from stallbook.session import create_local_df

UNIQUE = "unique"
NOT_NULL = "not_null"
FOREIGN_KEY = "foreign_key"


class IntegrityError(Exception):
    """Raised when rows violate a declared rule and must not be published."""


class Rule(NamedTuple):
    """A constraint on a table's columns. Nulls violate only ``NOT_NULL`` rules."""

    kind: str
    table: Table
    columns: tuple[str, ...]
    parent: Table | None = None

    @property
    def name(self) -> str:
        return "_".join([self.table.name, *self.columns, self.kind])


def declared_rules(tables: Iterable[Table], kind: str | None = None) -> list[Rule]:
    """Return the rules declared on the tables, optionally filtered by ``kind``."""
    rules = []
    for table in tables:
        rules.append(Rule(UNIQUE, table, table.key))
        if table.natural_key:
            rules.append(Rule(UNIQUE, table, (table.natural_key,)))
        rules += [Rule(NOT_NULL, table, (column,)) for column in table.required]
        for column, parent in table.foreign_keys:
            rules.append(Rule(FOREIGN_KEY, table, (column,), parent))
    return [rule for rule in rules if kind in (None, rule.kind)]


def check(
    rules: Sequence[Rule], frames: Frames, expect_clean: bool = False
) -> DataFrame:
    """Return one row of violation counts per rule, with zeros for rules that pass.

    ``violations`` counts the violating rows; for a unique key, the duplicates after the first row.
    ``bad_values`` counts their distinct values, with each null counted separately. ``conflicts``
    counts the duplicate keys whose rows differ. ``frames`` must contain the rules' tables and their
    parents. ``expect_clean`` doesn't affect the counts: it is faster when the rules pass and slower
    when they fail.
    """
    violations_df = (_prefiltered_violations if expect_clean else _count_violations)(
        rules, frames
    )
    rules_df = create_local_df(
        violations_df.sparkSession,
        [_describe_rule(rule) for rule in rules],
        "rule string, kind string, table_name string, column_name string, parent_table string",
    )
    return rules_df.join(violations_df, "rule", "left").drop("rule").fillna(0)


def enforce(tables: Iterable[Table], frames: Frames) -> None:
    """Raise if the tables violate any rule. ``frames`` must contain them and their parents."""
    rules = declared_rules(tables)
    violations = dict(
        _prefiltered_violations(rules, frames).select("rule", "violations").collect()
    )
    if failed_rules := [rule for rule in rules if rule.name in violations]:
        raise IntegrityError(
            "; ".join(
                _format_violation(rule, violations[rule.name]) for rule in failed_rules
            )
        )


def key_report(tables: Iterable[Table], frames: Frames) -> DataFrame:
    """Count duplicated values, surplus rows and values with conflicting rows per unique key."""
    return check(declared_rules(tables, UNIQUE), frames).selectExpr(
        "table_name",
        "bad_values AS repeated_keys",
        "violations AS surplus_rows",
        "conflicts AS conflicting_keys",
    )


def required_column_report(tables: Sequence[Table], frames: Frames) -> DataFrame:
    """Return the table's row count and the null count for each required column."""
    table_counts = row_counts(
        {table.name: frames[table.name] for table in tables}, "table_name"
    )
    return (
        check(declared_rules(tables, NOT_NULL), frames)
        .join(table_counts, "table_name")
        .select("table_name", "column_name", "row_cnt", "violations")
    )


def foreign_key_report(tables: Iterable[Table], frames: Frames) -> DataFrame:
    """Count orphan rows and distinct missing parent keys per foreign key."""
    return check(declared_rules(tables, FOREIGN_KEY), frames).selectExpr(
        "table_name",
        "column_name",
        "parent_table",
        "violations",
        "bad_values AS missing_keys",
    )


def _prefiltered_violations(rules: Sequence[Rule], frames: Frames) -> DataFrame:
    """Run ``_count_violations`` only for rule groups that a cheaper first pass flags as suspect."""
    groups = _group_rules_by_key(rules)
    exprs_by_table: dict[Table, list[str]] = {}
    for group_id, group in enumerate(groups):
        for position, rule in enumerate(group):
            if rule.columns:
                key_sql = _prefilter_key_sql(rule, is_matched=len(group) > 1)
                struct_sql = f"struct({group_id} AS family, {key_sql}, {position == 0} AS is_own)"
                exprs_by_table.setdefault(rule.table, []).append(
                    f"if({_rule_filter_sql(rule)}, {struct_sql}, NULL)"
                )
    rule_values = union_all(
        frames[table.name].selectExpr(f"inline({_array_sql(exprs)})")
        for table, exprs in exprs_by_table.items()
    )
    grouped_values = rule_values.filter("family IS NOT NULL").groupBy(
        "family", "number", "text"
    )
    suspect_values = grouped_values.agg(
        *aliased_exprs(own_rows="count_if(is_own)")
    ).filter("own_rows <> 1")
    suspect_group_ids = [
        group_id for (group_id,) in suspect_values.select("family").distinct().collect()
    ]
    if suspect_rules := [
        rule
        for rule in rules
        if any(rule in groups[group_id] for group_id in suspect_group_ids)
    ]:
        return _count_violations(suspect_rules, frames)
    ddl = "rule string, violations bigint, bad_values bigint, conflicts bigint"
    return create_local_df(rule_values.sparkSession, [], ddl)


def _prefilter_key_sql(rule: Rule, is_matched: bool) -> str:
    """Build the SQL for a rule's grouping key in the prefilter pass.

    References must be matched by value. Other keys can be hashed, since distinct hashes imply
    distinct values.
    """
    columns = ", ".join(rule.columns)
    if [rule.table.types[name] for name in rule.columns] in ([INT], [BIGINT]):
        return f"BIGINT({columns}) AS number, STRING(NULL) AS text"
    if is_matched:
        return f"0L AS number, STRING({columns}) AS text"
    return f"xxhash64({columns}) AS number, STRING(NULL) AS text"


def _count_violations(rules: Sequence[Rule], frames: Frames) -> DataFrame:
    """Compute the counts described in ``check`` for each violated rule, keyed by ``rule`` name.

    A value is valid if it appears exactly once in its unique key. Multiple occurrences violate
    uniqueness, and a missing value violates every rule that references it.
    """
    groups = _group_rules_by_key(rules)
    positions = range(max(map(len, groups)))
    rule_values = _explode_rule_values(groups, frames)
    value_counts = rule_values.groupBy(
        rule_values.drop("position", "fingerprint").columns
    ).agg(
        *aliased_exprs(
            **{
                f"rows_{position}": f"count_if(position = {position})"
                for position in positions
            }
        ),
        *aliased_exprs(conflict="min(fingerprint) < max(fingerprint)"),
    )

    violation_exprs = [
        "rows_0 - 1",
        *(f"if(rows_0 = 0, rows_{position}, 0)" for position in positions[1:]),
    ]
    rule_names_sql = _array_sql(
        _array_sql(f"'{rule.name}'" for rule in group) for group in groups
    )
    agg_exprs = aliased_exprs(
        violations="sum(row_cnt)", bad_values="count(*)", conflicts="count_if(conflict)"
    )
    return (
        value_counts.filter("rows_0 <> 1")
        .selectExpr(
            "family",
            "conflict",
            f"posexplode({_array_sql(violation_exprs)}) AS (position, row_cnt)",
        )
        .filter("row_cnt > 0")
        .groupBy(*aliased_exprs(rule=f"{rule_names_sql}[family][position]"))
        .agg(*agg_exprs)
    )


def _group_rules_by_key(rules: Sequence[Rule]) -> list[list[Rule]]:
    """Group rules that are counted together: a unique key, then the foreign keys referencing it.

    Nulls in a required column are treated as references to a key with no columns and no rows, so
    every null counts as a violation.
    """
    groups: dict[Rule, list[Rule]] = {}
    for rule in rules:
        if rule.kind == UNIQUE:
            groups.setdefault(rule, [rule])
        elif rule.kind == FOREIGN_KEY:
            parent_rule = Rule(UNIQUE, rule.parent, rule.parent.key)
            groups.setdefault(parent_rule, [parent_rule]).append(rule)
        else:
            groups[rule] = [Rule(UNIQUE, rule.table, columns=()), rule]
    return list(groups.values())


def _explode_rule_values(groups: Sequence[Sequence[Rule]], frames: Frames) -> DataFrame:
    """Explode each table row into one row per applicable rule.

    Each output row has the rule's group id (``family``), its ``position`` in the group, and the
    value in typed columns shared by all rules. Unique key rows carry a 64-bit row hash
    (``fingerprint``), so full rows are never shuffled.
    """
    shared_slots = sorted(
        {slot for group in groups for rule in group for slot in _key_column_slots(rule)}
    )
    exprs_by_table: dict[Table, list[str]] = {}
    for group_id, group in enumerate(groups):
        for position, rule in enumerate(group):
            if rule.columns:
                index_sql = f"{group_id} AS family, {position} AS position"
                expr = f"if({_rule_filter_sql(rule)}, struct({index_sql}, {_aligned_values_sql(rule, shared_slots)}), NULL)"
                exprs_by_table.setdefault(rule.table, []).append(expr)

    def explode_table(table: Table) -> DataFrame:
        hash_args = ", ".join(f"{column} IS NULL, {column}" for column in table.columns)
        inline_sql = f"inline({_array_sql(exprs_by_table[table])})"
        return frames[table.name].selectExpr(
            f"xxhash64({hash_args}) AS row_hash", inline_sql
        )

    return (
        union_all(map(explode_table, exprs_by_table))
        .filter("family IS NOT NULL")
        .selectExpr(
            "* EXCEPT (row_hash)", "if(position = 0, row_hash, NULL) AS fingerprint"
        )
    )


def _rule_filter_sql(rule: Rule) -> str:
    has_null = " OR ".join(f"{column} IS NULL" for column in rule.columns)
    return has_null if rule.kind == NOT_NULL else f"NOT ({has_null})"


def _key_column_slots(rule: Rule) -> Mapping[tuple[int, str], str]:
    """Map (position in the key, SQL type) to the column name for each of the rule's columns."""
    return {
        (index, rule.table.types[name]): name for index, name in enumerate(rule.columns)
    }


def _aligned_values_sql(rule: Rule, shared_slots: Sequence[tuple[int, str]]) -> str:
    rule_slots = _key_column_slots(rule)
    return ", ".join(
        f"CAST({rule_slots.get((index, sql_type), 'NULL')} AS {sql_type}) AS value_{slot_id}"
        for slot_id, (index, sql_type) in enumerate(shared_slots)
    )


def _array_sql(elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})"


def _describe_rule(rule: Rule) -> tuple[str | None, ...]:
    parent_name = rule.parent.name if rule.parent else None
    return rule.name, rule.kind, rule.table.name, ", ".join(rule.columns), parent_name


def _format_violation(rule: Rule, row_count: int) -> str:
    return f"{row_count} rows of {rule.table} break {rule.kind} ({', '.join(rule.columns)})"
