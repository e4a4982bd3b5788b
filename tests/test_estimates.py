"""Approximate queries must stay within their documented error bounds of the exact results."""

import bisect
from collections import Counter, defaultdict

from carparc.matching.queries import approx_similar_names
from carparc.models.sql import (
    KEYED_NAMES,
    MUNICIPALITY_MART,
    NAME_OUTCOMES,
    NORMALIZED_NAMES,
)
from carparc.quality.sql import TYPED_FLEET
from carparc.reports import queries, sketches
from tests import awkward_tables
from tests.comparison import rows, fetch_sql_rows


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def count_distinct_locations(locations):
    return len({location for location in locations if None not in location})


def test_name_cardinality(spark, any_dir):
    groups = defaultdict(list)
    landed_rows = fetch_sql_rows(
        "SELECT mes_referencia, uf, municipio, marca_modelo FROM fleet_landed", any_dir
    )
    for month, uf, municipality, name in landed_rows:
        for key in ((month, "state", uf), (month, "national", None)):
            groups[key].append((name, (uf, municipality)))
    actual = rows(queries.approx_name_cardinality(spark, any_dir))
    assert Counter(row[:4] for row in actual) == Counter(
        (*key, len(group)) for key, group in groups.items()
    )
    for *key, _, name_count, location_count in actual:
        exact_names, exact_locations = zip(*groups[tuple(key)])
        assert is_close(name_count, len(set(exact_names) - {None})) and is_close(
            location_count, count_distinct_locations(exact_locations)
        )


def test_model_reach(spark, any_dir):
    groups = defaultdict(list)
    for brand, model, _, uf, municipality, _, month in fetch_sql_rows(
        MUNICIPALITY_MART, any_dir
    ):
        for key in ((brand, model, month), (brand, model, None)):
            groups[key].append((uf, municipality))
    actual = rows(queries.approx_model_reach(spark, any_dir))
    assert Counter(row[:4] for row in actual) == Counter(
        (*key, len(group)) for key, group in groups.items()
    )
    assert all(
        is_close(row[4], count_distinct_locations(groups[row[:3]])) for row in actual
    )


def test_quantity_quantiles(spark, any_dir):
    statement = f"SELECT mes_referencia, uf, list(quantity ORDER BY quantity) FROM ({TYPED_FLEET}) WHERE quantity > 0"
    groups = {
        (month, uf): values
        for month, uf, values in fetch_sql_rows(f"{statement} GROUP BY ALL", any_dir)
    }
    actual = rows(queries.approx_quantity_quantiles(spark, any_dir))
    assert Counter(row[:4] for row in actual) == Counter(
        (*key, len(group), group[-1]) for key, group in groups.items()
    )
    for month, uf, count, _, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect.bisect_left(groups[month, uf], estimate) + 1
            max_rank = bisect.bisect(groups[month, uf], estimate)
            tolerance = 1 + 0.005 * count
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_quantiles_preserve_values_beyond_double_precision(spark, tmp_path):
    fleet_rows = [
        ("VZ", "PORTO", "X", "2010", str(quantity), "m")
        for quantity in (*[1] * 5, *[7] * 4, 2**53 + 3)
    ]
    actual_df = queries.approx_quantity_quantiles(
        spark, awkward_tables.write(tmp_path, fleet_landed=fleet_rows)
    )
    assert rows(actual_df) == [("m", "VZ", 10, 2**53 + 3, 1, 7, 2**53 + 3)]


def test_heavy_hitter_models(spark, any_dir):
    join_sql = f"fleet_landed JOIN ({KEYED_NAMES}) USING (marca_modelo)"
    items_sql = f"SELECT mes_referencia, marca_bruta, modelo_base FROM {join_sql}"
    exact_counts = Counter(
        item for item in fetch_sql_rows(items_sql, any_dir) if item[1] and item[2]
    )
    monthly_totals = Counter(month for month, _, _ in exact_counts.elements())
    actual = {
        row[:3]: row[3:] for row in rows(queries.approx_heavy_models(spark, any_dir))
    }
    assert {
        item
        for item, count in exact_counts.items()
        if count >= 0.005 * monthly_totals[item[0]]
    } <= set(actual)
    for item, (total, estimate) in actual.items():
        assert total == monthly_totals[item[0]] and exact_counts[item] >= 0.004 * total
        assert abs(estimate - exact_counts[item]) <= 0.001 * total


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    name_expr = "CASE WHEN id < 500 THEN 'A/HEAVY' WHEN id < 899 THEN 'A/LIGHT' ELSE 'A/M' || id END AS marca_modelo"
    location_exprs = ["'VZ' AS uf", "string(id % 40000) AS municipio"]
    fleet_df = spark.range(100_000).selectExpr(
        name_expr, "'m' AS mes_referencia", *location_exprs
    )
    ((*item, estimate),) = rows(sketches.find_heavy_hitter_models(fleet_df))
    assert item == ["m", "A", "HEAVY", 100_000] and abs(estimate - 500) <= 100
    for *_, name_count, location_count in rows(
        sketches.estimate_name_cardinality(fleet_df)
    ):
        assert is_close(name_count, 99_103) and is_close(location_count, 40_000)


def test_similar_names_have_high_recall_and_no_false_positives(spark, any_dir):
    outcomes_sql = f"({NORMALIZED_NAMES}) JOIN ({NAME_OUTCOMES}) USING (marca_modelo)"
    names_sql = f"SELECT nome_norm, bool_or(is_matched) FROM {outcomes_sql}"
    trigrams = {True: {}, False: {}}
    for name, is_matched in fetch_sql_rows(
        f"{names_sql} WHERE len(nome_norm) >= 3 GROUP BY 1", any_dir
    ):
        trigrams[is_matched][name] = {
            name[start : start + 3] for start in range(len(name) - 2)
        }
    true_pairs = {
        (unmatched_name, matched_name, similarity)
        for unmatched_name, left_trigrams in trigrams[False].items()
        for matched_name, right_trigrams in trigrams[True].items()
        if (overlap := len(left_trigrams & right_trigrams))
        and (
            similarity := overlap / (len(left_trigrams) + len(right_trigrams) - overlap)
        )
        >= 0.7
    }
    actual = rows(approx_similar_names(spark, any_dir))
    assert set(actual) <= true_pairs
    assert len(set(actual)) == len(actual) >= len(true_pairs) * 9 // 10
