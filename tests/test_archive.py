"""Records with fields that nobody declared. All of them are made up for the tests."""

import json

from rosterlake.jobs.archive import (
    ARCHIVE_TABLE,
    archive_transactions,
    extract_undeclared_fields,
)
from rosterlake.operators.players import explode_attributes, with_validity
from rosterlake.sources.landing import read_catalog_snapshots
from tests.helpers import bag


def save(path, text):
    path.parent.mkdir(parents=True)
    path.write_text(text, encoding="utf-8")


def make_transaction_record(txn_id, day, **fields):
    return {
        "transaction_id": txn_id,
        "fetched_at": f"2024-09-0{day}T00:00:00Z",
        **fields,
    }


def test_archive_preserves_undeclared_fields_from_any_batch(warehouse, tmp_path):
    declared_fields = {"league_id": "007", "week": 1, "type": "trade"}
    first_batch = [
        make_transaction_record("a", 2, Note="naïve\nline", note=None),
        make_transaction_record("b", 2, note="old"),
    ]
    json_lines = "\n\n".join(
        json.dumps(record | declared_fields) for record in first_batch
    )
    save(tmp_path / "first/league_transactions/lines.json", json_lines)
    archive_transactions(str(tmp_path / "first"), warehouse)

    second_batch = [
        make_transaction_record("a", 1, Note="older"),
        make_transaction_record("b", 3, voters=[3, None]),
        make_transaction_record(
            "c", 3, settings={"waiver_bid": 4, "seq": 9}, leg={"of": []}
        ),
    ]
    response_path = (
        tmp_path / "second/league_transactions/league_id=007/week=9/saved.json"
    )
    save(response_path, json.dumps(second_batch, indent=2))
    for _ in range(2):
        archive_transactions(str(tmp_path / "second"), warehouse, multiline=True)

    archive_df = warehouse.read(ARCHIVE_TABLE)
    assert bag(
        archive_df.select("transaction_id", "type", "settings.waiver_bid")
    ) == bag([("a", "trade", None), ("b", None, None), ("c", None, 4)])
    assert bag(extract_undeclared_fields(archive_df)) == bag(
        [
            ("a", "007", 1, "Note", "naïve\nline"),
            ("b", "007", 9, "voters", "[3,null]"),
            ("c", "007", 9, "settings.seq", "9"),
            ("c", "007", 9, "leg", '{"of":[]}'),
        ]
    )


def test_catalog_snapshot_is_exploded_into_typed_attributes(spark, tmp_path):
    player_json = r"""{"player_id": "8", "age": 1, "age": 2.5, "Age": "26", "name": "Zoë ", "gone":
        null, "active": true, "quoted": "true", "tags": ["a", 1], "more": {"x": null}}"""
    save(
        tmp_path / "fetched_micros=1500000/players.json",
        f'{{"7": {player_json}, "8": {player_json}}}',
    )
    snapshots_df = read_catalog_snapshots(spark, str(tmp_path))
    validity_df = with_validity(snapshots_df).selectExpr(
        "player_key", "unix_millis(fetched_at)", "valid"
    )
    assert bag(validity_df) == bag([("7", 1500, False), ("8", 1500, True)])
    attributes_df = (
        explode_attributes(snapshots_df)
        .filter("player_key = '7'")
        .drop("fetched_at", "player_key")
    )
    assert bag(attributes_df) == bag(
        [
            ("player_id", "string", "8", None, None),
            ("age", "number", None, 2.5, None),
            ("Age", "string", "26", None, None),
            ("name", "string", "Zoë ", None, None),
            ("active", "boolean", "true", None, None),
            ("quoted", "string", "true", None, None),
            ("tags", "array", None, None, '["a",1]'),
            ("more", "object", None, None, '{"x":null}'),
        ]
    )
