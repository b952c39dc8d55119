"""Read events for selected items.

The item dictionary links each item to a single event table. An event is *routed* if it is stored in
that table. Events with unknown items, or stored in a different table, are considered unreliable.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardloom.operators.lookup import Lookup, build_lookup
from wardloom.operators.small import create_local_dataframe
from wardloom.sources.reader import Sources

# Maps each ICU event table to the name of its ``value`` column in the union.
_VALUE_COLUMN_BY_TABLE = {
    "chartevents": "value_text",
    "procedureevents": "value_number",
    "outputevents": "value_number",
    "datetimeevents": "value_time",
    "inputevents": "value",
    "ingredientevents": "value",
}
ITEM_COLUMNS = (
    "label",
    "abbreviation",
    "linksto",
    "category",
    "unitname",
    "param_type",
)
EVENT_COLUMNS = (
    "subject_id",
    "hadm_id",
    "stay_id",
    "charttime",
    "starttime",
    "endtime",
    "storetime",
    "value_text",
    "value_number",
    "value_time",
    "valuenum",
    "valueuom",
    "orderid",
    "linkorderid",
    "statusdescription",
    "rate",
    "rateuom",
    "amount",
    "amountuom",
    "totalamount",
    "totalamountuom",
    "originalamount",
    "originalrate",
    "ordercategoryname",
    "secondaryordercategoryname",
    "ordercategorydescription",
)


def read_routed_events(
    sources: Sources,
    table: str,
    items: Collection[int] | Lookup,
    **dictionary_columns: str,
) -> DataFrame:
    """Read routed events for ``items`` from one table, adding dictionary columns given as ``new_column="column"``."""
    if isinstance(items, Lookup):
        events_df = items.restrict(sources[table], "itemid")
    else:
        events_df = sources[table].filter(col("itemid").isin(*items))
    item_lookup = sources.vocabulary.items_of(table, items)
    routed_df = item_lookup.restrict(events_df, "itemid")
    return (
        item_lookup.attach(routed_df, "itemid", **dictionary_columns)
        if dictionary_columns
        else routed_df
    )


def read_all_routed_events(sources: Sources, table: str) -> DataFrame:
    return sources.vocabulary.items_of(table).restrict(sources[table], "itemid")


def read_full_events(sources: Sources, items: Collection[int] | DataFrame) -> DataFrame:
    """Read routed events for ``items`` from every ICU event table, with all event and dictionary columns.

    ``items`` is a collection of IDs or a DataFrame with an ``itemid`` column, such as a search result.
    Each table is scanned only for the items linked to it.
    """
    if isinstance(items, DataFrame):
        items_df = sources.dictionary.join(
            items.select("itemid"), "itemid", "left_semi"
        )
    else:
        items_df = sources.dictionary.filter(col("itemid").isin(*items))
    item_lookup = build_lookup(items_df, "itemid")
    event_dfs = [
        read_routed_events(sources, table, item_lookup).withColumnRenamed("value", name)
        for table, name in _VALUE_COLUMN_BY_TABLE.items()
    ]
    unioned_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), event_dfs
    )
    enriched_df = item_lookup.attach(
        unioned_df, "itemid", **{column: column for column in ITEM_COLUMNS}
    )
    return enriched_df.select("itemid", *ITEM_COLUMNS, *EVENT_COLUMNS)


def read_lab_events(sources: Sources, items: Collection[int] | DataFrame) -> DataFrame:
    """Read raw inpatient lab events for ``items``, adding ``label``, ``fluid`` and ``lab_category``.

    ``items`` is as in :func:`read_full_events`, but may include items that are unmapped or not in the dictionary.
    """
    if not isinstance(items, DataFrame):
        items = create_local_dataframe(sources.spark, zip(items), "itemid bigint")
    items_df = (
        items.select("itemid").distinct().join(sources.dictionary, "itemid", "left")
    )
    item_lookup = build_lookup(items_df.select("itemid", "label", "fluid"), "itemid")
    inpatient_df = item_lookup.restrict(sources["labevents"], "itemid").filter(
        "hadm_id IS NOT NULL"
    )
    enriched_df = item_lookup.attach(
        inpatient_df, "itemid", label="label", fluid="fluid"
    )
    return sources.vocabulary.sheet("labs").attach(
        enriched_df, "itemid", lab_category="category"
    )


def read_point_events(
    sources: Sources, items: Collection[int] | Lookup, **dictionary_columns: str
) -> DataFrame:
    """Read routed chart and procedure events for ``items`` into a common schema. Procedures use their end time."""
    common_columns = ["itemid", *dictionary_columns, "hadm_id", "stay_id"]
    chart_df = read_routed_events(
        sources, "chartevents", items, **dictionary_columns
    ).selectExpr(
        "'chartevents' AS source_table",
        *common_columns,
        "charttime AS event_time",
        "value AS value_text",
        "valuenum AS value_number",
        "valueuom",
        "storetime",
    )
    procedure_df = read_routed_events(
        sources, "procedureevents", items, **dictionary_columns
    ).selectExpr(
        "'procedureevents' AS source_table",
        *common_columns,
        "endtime AS event_time",
        "value AS value_number",
        "valueuom",
        "storetime",
    )
    return chart_df.unionByName(procedure_df, allowMissingColumns=True)
