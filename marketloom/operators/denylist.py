"""Apply denylist edits and compute their effect on moderation verdicts.

Edits apply in ``(edited_at, edit_id)`` order, after all stored entries. A ban appends an entry. An unban deletes
every existing entry that matches its id or its SKU, including that entry's other key. An entry is therefore active
until the first subsequent unban of either of its keys, so the edits need not be replayed sequentially.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketloom.functions import clock
from marketloom.functions.scalars import finite_or_null, non_empty
from marketloom.operators.joins import null_safe_join
from marketloom.operators.moderation import Screen
from marketloom.operators.ordering import as_of_join, with_row_number
from marketloom.schemas import POSITION_COLUMNS, PRODUCT_KEYS
from marketloom.workspace import materialize

BAN, UNBAN = "ban", "unban"
STORED, EDIT = "stored", "edit"
MISSING_ID_PLACEHOLDER = "N/A"
ENTRY_STRING_COLUMNS = (*PRODUCT_KEYS, "name", "reason")
EARLIEST, LATEST = -(2**63), 2**63 - 1


def explode_keys(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot to one row per non-empty product key, as ``kind`` (``product_id`` or ``sku``) and ``key``."""
    return df.unpivot(list(id_columns), list(PRODUCT_KEYS), "kind", "key").filter(
        F.col("key") != ""
    )


def build_key_sets(denylist: DataFrame) -> DataFrame:
    """Build the product id and SKU lookup sets: each banned key with its entry count and the size of its set."""
    keys = materialize(
        explode_keys(denylist).groupBy("kind", "key").agg(F.count("*").alias("entries"))
    )
    set_sizes = keys.groupBy("kind").agg(F.count("*").alias("set_size"))
    return keys.join(F.broadcast(set_sizes), "kind").withColumnRenamed(
        "key", "banned_key"
    )


def listing(denylist: DataFrame) -> DataFrame:
    """Format the entries for display to moderators, numbered in insertion order."""
    return with_row_number(
        denylist.select("entry_seq", *ENTRY_STRING_COLUMNS), ["entry_seq"], "list_no"
    ).select(
        "list_no",
        F.coalesce("product_id", F.lit(MISSING_ID_PLACEHOLDER)).alias("product_id"),
        "sku",
        "name",
        "reason",
    )


def edit_rejection_reason() -> Column:
    """Return an edit's rejection reason: ``unknown_command``, ``no_key``, or null if it is accepted."""
    has_no_key = F.coalesce(*map(non_empty, PRODUCT_KEYS)).isNull()
    return F.when(~F.col("command").isin(BAN, UNBAN), "unknown_command").when(
        has_no_key, "no_key"
    )


def get_rejected_edits(edits: DataFrame) -> DataFrame:
    """Return the edits that cannot be applied, with the rejection reason in ``refusal``."""
    return edits.withColumn("refusal", edit_rejection_reason()).filter(
        F.col("refusal").isNotNull()
    )


def get_active_entries(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the entries still active after the edits, with their ``origin``, ``source_id`` and ``step`` sort key."""
    entries = _union_stored_and_added_entries(denylist, edits)
    unbans = _accepted(edits, UNBAN)
    for key in PRODUCT_KEYS:
        last_unban = (
            unbans.filter(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.max("step").alias("lifted"))
        )
        entries = null_safe_join(
            entries,
            last_unban,
            [key],
            "left_anti",
            where=F.col("lifted") > F.col("step"),
        )
    return entries


def apply_edits(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the edited denylist, with ``entry_seq`` renumbered from 1 and each entry's ``origin`` and ``source_id``."""
    return with_row_number(
        get_active_entries(denylist, edits), ["step"], "entry_seq"
    ).select("entry_seq", *ENTRY_STRING_COLUMNS, "added_at", "origin", "source_id")


def compute_change_impact(
    catalog: DataFrame, denylist: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return the catalog rows whose verdict the edits change, labelled ``take_down`` or ``restore``."""
    updated_denylist = materialize(
        get_active_entries(denylist, edits).select(
            F.col("source_id").alias("entry_seq"), *PRODUCT_KEYS
        )
    )
    output_columns = [*PRODUCT_KEYS, "store_id"]
    baseline = (
        Screen.of(denylist)
        .flag(catalog, ["ordinal"])
        .select("ordinal", *output_columns, F.col("banned").alias("was"))
    )
    changed = (
        Screen.of(updated_denylist)
        .flag(baseline, ["ordinal"])
        .filter(F.col("banned") != F.col("was"))
    )
    return changed.select(
        "ordinal",
        F.when(F.col("banned"), "take_down").otherwise("restore").alias("effect"),
        *output_columns,
    )


def get_verdicts_as_of(
    products: DataFrame, denylist: DataFrame, edits: DataFrame
) -> DataFrame:
    """Return each record's point-in-time verdict as of ``msg_ts``, along with its verdict under the unedited denylist.

    A key is banned at a given time if, of its entries added by then, the one with the latest end time is still active.
    """
    intervals = materialize(
        explode_keys(_get_validity_intervals(denylist, edits), "origin", "at", "until")
    )
    records = materialize(
        products.select(
            *POSITION_COLUMNS, *PRODUCT_KEYS, F.unix_micros("msg_ts").alias("at")
        )
    )
    ever_banned_keys = intervals.groupBy("kind", "key").agg(
        F.bool_or(F.col("origin") == STORED).alias("stored")
    )
    candidates = null_safe_join(
        explode_keys(records, *POSITION_COLUMNS, "at"),
        ever_banned_keys,
        ["kind", "key"],
    )
    with_ban_end = as_of_join(
        candidates,
        intervals.select("kind", "key", "at", F.col("until").alias("match")),
        ["kind", "key"],
        "at",
    )
    verdicts = with_ban_end.groupBy(*POSITION_COLUMNS).agg(
        F.bool_or(F.col("match") > F.col("at")).alias("banned_then"),
        F.bool_or("stored").alias("banned_at_start"),
    )
    return (
        records.select(*POSITION_COLUMNS, "product_id")
        .join(verdicts, list(POSITION_COLUMNS), "left")
        .fillna(False)
    )


def _step_sort_key(epoch_micros: Column, sequence_column: str) -> Column:
    return F.struct(
        epoch_micros.alias("at"), F.col(sequence_column).alias("number")
    ).alias("step")


def _accepted(edits: DataFrame, command: str) -> DataFrame:
    return edits.filter(
        edit_rejection_reason().isNull() & (F.col("command") == command)
    ).select(
        *(non_empty(name).alias(name) for name in ENTRY_STRING_COLUMNS),
        clock.epoch_seconds("edited_at").alias("added_at"),
        F.lit(EDIT).alias("origin"),
        F.col("edit_id").alias("source_id"),
        _step_sort_key(F.unix_micros("edited_at"), "edit_id"),
    )


def _union_stored_and_added_entries(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    stored = denylist.select(
        *ENTRY_STRING_COLUMNS,
        finite_or_null("added_at").alias("added_at"),
        F.lit(STORED).alias("origin"),
        F.col("entry_seq").alias("source_id"),
        _step_sort_key(F.lit(EARLIEST), "entry_seq"),
    )
    return stored.unionByName(_accepted(edits, BAN))


def _get_validity_intervals(denylist: DataFrame, edits: DataFrame) -> DataFrame:
    """Return each entry's keys and its validity interval, from ``at`` to ``until``, in epoch microseconds."""
    entries = _union_stored_and_added_entries(denylist, edits).withColumn(
        "keys", F.struct(*PRODUCT_KEYS)
    )
    unbans = explode_keys(_accepted(edits, UNBAN), "step").withColumn(
        "match", F.col("step.at")
    )
    with_next_unban = as_of_join(
        explode_keys(entries, "origin", "step", "keys"),
        unbans,
        ["kind", "key"],
        "step",
        forward=True,
    )
    return (
        with_next_unban.groupBy("origin", "step", "keys")
        .agg(F.coalesce(F.min("match"), F.lit(LATEST)).alias("until"))
        .select("origin", "keys.*", "step.at", "until")
    )
