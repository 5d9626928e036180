"""Error bounds of sketch-based reports, and shortest paths between locations."""

import math

from meterline.operators.chains import find_shortest_paths
from meterline.plans import reports, reports_sql
from meterline.schemas import make_schema
from tests.comparison import open_database
from tests.samples import make_df, collect_rows


def test_speed_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    with open_database(data_dir) as database:
        speeds = dict(database.sql(reports_sql.SORTED_SPEEDS).fetchall())
    approx_rows = collect_rows(reports.approx_speed_percentiles(spark, data_dir))
    assert [row[:2] for row in approx_rows] == sorted(
        (location, len(values)) for location, values in speeds.items()
    )
    for location, count, *estimates in approx_rows:
        for quantile, estimate in zip((0.1, 0.5, 0.9), estimates, strict=True):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count + 1), count)
            assert (
                speeds[location][min_rank - 1]
                <= estimate
                <= speeds[location][max_rank - 1]
            )


def test_distinct_route_counts_are_within_three_percent(spark, data_dir):
    with open_database(data_dir) as database:
        exact_rows = database.sql(reports_sql.EXACT_ROUTE_COUNTS).fetchall()
    approx_rows = collect_rows(reports.approx_distinct_routes(spark, data_dir))
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    assert all(
        abs(row[3] - exact[3]) <= 0.03 * exact[3]
        for row, exact in zip(approx_rows, exact_rows, strict=True)
    )


def test_shortest_path_minimises_duration_and_breaks_ties_by_fewest_hops(spark):
    edges = [(str(node), str(node + 1), 2) for node in range(6)] + [
        ("0", "6", 13),
        ("0", "2", 4),
        ("x", "0", 1),
    ]
    schema = make_schema(
        from_location_id="string", to_location_id="string", direct_minutes="integer"
    )
    paths = {
        row[:2]: row[2:]
        for row in collect_rows(find_shortest_paths(make_df(spark, edges, schema)))
    }
    assert paths["0", "6"] == (12, 5, 13)
    assert paths["0", "2"] == (4, 1, 4)
    assert paths["x", "6"] == (13, 6, None)
    assert len(paths) == math.comb(8, 2)
