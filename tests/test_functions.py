import json
from decimal import Decimal

from pyspark.sql.functions import col, lit

from rosterlake.functions import documents, nested, text
from rosterlake.functions.amounts import money_literal, safe_divide
from rosterlake.operators.joins import union_batches
from rosterlake.operators.lineups import (
    score_lineups,
    compare_substring_and_exact_scores,
)
from rosterlake.sources.schemas import SCHEMAS
from tests.awkward import START_TIME
from tests.helpers import bag, make_df


def evaluate(column_fn, values, ddl="string"):
    df = make_df([(value,) for value in values], f"x {ddl}")
    return [row[0] for row in df.select(column_fn(col("x"))).collect()]


def test_season_year_requires_exactly_four_ascii_digits():
    seasons = [
        "2024",
        "0099",
        "24",
        "20245",
        " 2024",
        "2024\n",
        "+024",
        "２０２４",
        None,
    ]
    assert evaluate(text.season_year, seasons) == [2024, 99, *[None] * 7]


def test_pair_labels_are_sorted_before_apostrophes_are_removed():
    labels = evaluate(
        lambda name: text.pair_label(name, lit("oa")), ["o'z", "Z", "oa", None]
    )
    assert labels == ["[oz, oa]", "[Z, oa]", "[oa, oa]", None]


def test_missing_player_name_falls_back_to_id():
    full_names = ["Al", "nan", "NaN", "", None]
    names = evaluate(lambda name: text.player_name(name, lit("7")), full_names)
    assert names == ["Al", "7", "NaN", "", "7"]


def test_first_entry_uses_stored_order_and_is_null_when_empty():
    maps = [[("z", "last"), ("a", "first")], [], None]
    ddl = "map<string, string>"
    assert evaluate(nested.first_map_key, maps, ddl) == ["z", None, None]
    assert evaluate(nested.first_map_value, maps, ddl) == ["last", None, None]
    assert evaluate(nested.element_count, maps, ddl) == [2, 0, 0]
    assert evaluate(nested.first_element, [[3, 1], [None, 1], []], "array<int>") == [
        3,
        None,
        None,
    ]


def test_money_is_exact_and_safe_divide_requires_positive_denominator():
    assert evaluate(lambda count: count * money_literal(0.1), [3], "int") == [
        Decimal("0.30")
    ]
    assert evaluate(lambda x: safe_divide(lit(1), x), [4, 0, -1, None], "int") == [
        0.25,
        *[None] * 3,
    ]


def test_starter_totals_for_short_long_and_invalid_lineups():
    player_ids = [str(number) for number in range(25)]
    points = Decimal("0.10")
    lineups = [
        (["a", "a", "b", None, "0"], {"a": points, "b": None, "bench": points}),
        (["b", "a"], {"a": points, "b": None}),
        (["b"], {"a": points, "b": None}),
        (player_ids[:10], dict.fromkeys(player_ids, points)),
        (player_ids[:11], dict.fromkeys(player_ids, points)),
        (player_ids, dict.fromkeys(player_ids, Decimal("99999999.99"))),
        (["ab"], {"a": points}),
        ([], {"a": points}),
        (None, {"a": points}),
        (["a"], None),
    ]
    df = make_df(
        lineups, "starters array<string>, players_points map<string, decimal(10,2)>"
    )
    totals = [row.points for row in score_lineups(df).collect()]
    assert totals == [
        points,
        points,
        0,
        1,
        11 * points,
        Decimal("2499999999.75"),
        *[None] * 4,
    ]


def test_attributes_are_null_for_malformed_or_non_object_json():
    # Synthetic documents, each invalid in a different way.
    invalid_docs = [
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{}',
        '{"a": 1},{}',
        '{"a": 1}]',
        "{'a': 1}",
    ]
    invalid_docs += [
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '[{"a": 1}]',
        "null",
        '"text"',
        "",
        None,
    ]
    assert evaluate(documents.attributes, invalid_docs) == [None] * len(invalid_docs)
    assert evaluate(documents.attribute_kinds, invalid_docs) == [None] * len(
        invalid_docs
    )


def test_attributes_are_strings_and_duplicate_keys_keep_last_value():
    doc = r' {"a": 1, "n": {"x": [1, null]}, "\u0061": "\u00d8", "b": true, "b": null, "A": 2.5} '
    assert evaluate(documents.attributes, [doc, "{}"]) == [
        {"a": "Ø", "n": '{"x":[1,null]}', "b": None, "A": "2.5"},
        {},
    ]


def test_attribute_kinds_distinguish_quoted_from_unquoted_values():
    values_by_type = {
        "null": [None],
        "boolean": [True, False],
        "integer": [0, -7, 2.0, 1e20, 10**40],
        "double": [0.5, -1e-9],
        "string": ["7", "true", "", "ends in \\", '"', "x" * 100_000, [1], {"a": 1}],
    }
    doc = {
        f'{dtype} "{i}"': v
        for dtype in values_by_type
        for i, v in enumerate(values_by_type[dtype])
    }
    inferred_types = evaluate(documents.attribute_kinds, [json.dumps(doc)])[0]
    assert inferred_types == {name: name.split()[0] for name in doc}


def test_batches_are_unioned_by_name():
    unioned_df = union_batches(
        [make_df([(1, "x")] * 2, "a int, b string"), make_df([("y",)], "b string")]
    )
    assert bag(unioned_df) == bag([(1, "x"), (1, "x"), (None, "y")])


def test_substring_matching_can_count_more_starters_than_lineup_slots():
    starters = [f"{digit}0" for digit in "123456789"]
    points = dict.fromkeys([*starters, *"123456789", "DEF"], Decimal(1))
    matchups = make_df(
        [("L", 1, 1, 1, starters, points, START_TIME)], SCHEMAS["matchups"]
    )
    assert compare_substring_and_exact_scores(matchups).select(
        "old_points", "points"
    ).first() == (18, 9)
