"""Tests for the optional tables beyond the standard nine, with hand-computed results on synthetic records."""

from tests import hospital as h
from tests.comparison import assert_rows_equal
from tests.hospital import at, make_chart_event, make_sources, utc_at
from wardloom.plans.outputs import OutputFolder
from wardloom.tables.medications import medication_admin_intermittent_table


def test_crrt_snapshot_uses_first_parseable_value_of_lowest_item_id(spark, tmp_path):
    category_by_item = {
        1: "method",
        2: "pump_speed",
        3: "pump_speed",
        4: "fluid_removed",
        5: "filter",
        6: "bath_flow",
    }
    mappings = [
        {
            "sheet": "dialysis",
            "itemid": item_id,
            "category": category,
            "detail": "crrt" if item_id < 6 else "intermittent",
        }
        for item_id, category in category_by_item.items()
    ]
    events = [
        *[
            make_chart_event(1, " Slow "),
            make_chart_event(3, "90"),
            make_chart_event(2, "off", storetime=at(0)),
            make_chart_event(2, "150"),
        ],
        *[
            make_chart_event(2, "200", storetime=at(1)),
            make_chart_event(2, "1000", storetime=at(1)),
            make_chart_event(4, " -5 "),
            make_chart_event(6, "7"),
        ],
        *[
            make_chart_event(2, "off", at(1)),
            make_chart_event(1, None, at(1)),
            make_chart_event(5, "1", at(1)),
            make_chart_event(3, "0", at(2)),
        ],
    ]
    items = [
        {"itemid": item_id, "linksto": "chartevents"} for item_id in category_by_item
    ]
    output = OutputFolder(spark, str(tmp_path))
    quality_metrics = output.build(
        "crrt_therapy",
        make_sources(spark, chartevents=events, mapping_rows=mappings, d_items=items),
    )
    expected = [
        ("1", utc_at(0), " Slow ", 1000.0, None, None, None, -5.0),
        ("1", utc_at(2), None, 0.0, *[None] * 4),
    ]
    assert_rows_equal(output.table("crrt_therapy").read(), expected)
    assert quality_metrics == {"values_not_numbers": 2}


def test_intermittent_doses_include_drugs_mapped_elsewhere(spark):
    elsewhere_mapping = {
        "sheet": "medications",
        "itemid": h.SEDATIVE,
        "category": "dopamine",
        "decision": "TO MAP, ELSEWHERE",
    }
    drug_push = {
        "itemid": h.SEDATIVE,
        "starttime": at(1),
        "amount": 2.0,
        "ordercategorydescription": "Drug Push",
    }
    input_events = [
        {**drug_push, "statusdescription": "Paused"},
        {**drug_push, "statusdescription": "Stopped", "storetime": at(2)},
        {**drug_push, "amount": float("nan")},
        {**drug_push, "ordercategorydescription": "drug push"},
        {
            "itemid": h.PRESSOR,
            "starttime": at(1),
            "amount": -1.0,
            "ordercategoryname": "05-Med Bolus",
        },
    ]
    sources = make_sources(
        spark, inputevents=input_events, mapping_rows=[*h.MAPPINGS, elsewhere_mapping]
    )
    doses_df = medication_admin_intermittent_table(sources).filter(
        "med_group = 'vasoactives'"
    )
    expected = [
        ("dopamine", 2.0, "Stopped"),
        ("dopamine", None, None),
        ("norepinephrine", -1.0, None),
    ]
    assert_rows_equal(
        doses_df.select("med_category", "med_dose", "mar_action_name"), expected
    )
