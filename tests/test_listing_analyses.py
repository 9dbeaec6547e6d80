"""Compare housing analyses that have no SQL equivalent with local brute-force implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from math import ceil, sqrt

import numpy as np

from tallyhouse.housing import queries, stock
from tallyhouse.housing.relistings import HOME_KEY_COLUMNS
from tallyhouse.session import HOT_GROUP_ROWS, settings
from tallyhouse.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    components_of,
    collect_rows,
    sql,
    write_tables,
)


def group_listings(folder, keys, condition):
    groups = defaultdict(list)
    rows = sql(
        folder, f"FROM flats JOIN advertisement USING (id) WHERE {condition}"
    ).to_pylist()
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def write_priced_listings(folder, rows):
    """Write listings with an area of one square metre from (city, posting date, price) tuples."""
    flats = [(id, city, None, 1, 1) for id, (city, _, _) in enumerate(rows)]
    adverts = [(id, day, None, price) for id, (_, day, price) in enumerate(rows)]
    return write_tables(folder, {"flats": flats, "advertisement": adverts})


def test_similar_listings_match_brute_force_knn(spark, any_folder):
    neighbours_by_id = defaultdict(list)
    for id, *neighbour in sorted(
        collect_rows(queries.similar_listings(spark, any_folder))
    ):
        neighbours_by_id[id].append(neighbour)

    not_null_filter = "city_id + total_area + rooms + floor + floors_total IS NOT NULL"
    for rows in group_listings(any_folder, ["city_id"], not_null_filter).values():
        features = [
            [r["total_area"], r["rooms"], r["floor"], r["floors_total"]] for r in rows
        ]
        points = np.array(features) / [10, 1, 5, 5]
        ids = np.array([row["id"] for row in rows])
        is_closed = np.array([row["days_exposition"] is not None for row in rows])
        for id, point in zip(ids[~is_closed], points[~is_closed]):
            distances = np.linalg.norm(points[is_closed] - point, axis=1)
            expected, actual = np.sort(distances)[:5], neighbours_by_id.pop(id, [])
            assert (
                len(actual)
                == len({other_id for _, other_id, _ in actual})
                == len(expected)
            )
            for index, (rank, other_id, distance) in enumerate(actual):
                assert rank == index + 1
                assert abs(distance - expected[index]) < 1e-9
                assert (
                    abs(distance - distances[ids[is_closed] == other_id].item()) < 1e-9
                )
    assert not neighbours_by_id


def chains_from_all_pairs(folder):
    def is_relisting(later, earlier):
        if earlier["days_exposition"] is None:
            return False
        days_between = (
            later["first_day_exposition"] - earlier["first_day_exposition"]
        ).days
        price_match = (
            abs(later["last_price"] - earlier["last_price"])
            <= earlier["last_price"] / 10
        )
        return (
            price_match and 0 <= days_between - round(earlier["days_exposition"]) <= 60
        )

    condition = "city_id + total_area + year(first_day_exposition) IS NOT NULL AND last_price > 0"
    chains = []
    for rows in group_listings(folder, HOME_KEY_COLUMNS, condition).values():
        edges = [(a["id"], b["id"]) for a in rows for b in rows if is_relisting(b, a)]
        chain_ids = components_of([row["id"] for row in rows], edges)
        for id, chain_id in chain_ids.items():
            days = [
                row["first_day_exposition"]
                for row in rows
                if chain_ids[row["id"]] == chain_id
            ]
            chains.append((id, chain_id, len(days), min(days)))
    return chains


def test_relisting_chains_match_pairwise_reference(spark, any_folder):
    assert_same_rows(
        queries.relisting_chains(spark, any_folder), chains_from_all_pairs(any_folder)
    )


def test_relisting_chains_handle_hot_keys_with_borderline_matches(spark, tmp_path):
    rng, flats, adverts = random.Random(8), [], []
    for home in range(120):
        # Cluster removals around one date and price, and new postings near both match thresholds.
        day = date(2016, 1, 1) + timedelta(rng.randrange(61))
        price = rng.uniform(900, 1100)
        delay = rng.choice([-8, 68])
        factor = rng.choice([0.885, 1.115])
        for is_closed in [True, False] * 25:
            posting_date = day + timedelta(
                rng.randint(-12, 12) + (-500 if is_closed else delay)
            )
            asking_price = (
                price * rng.uniform(0.98, 1.02) * (1 if is_closed else factor)
            )
            adverts.append(
                (
                    len(flats),
                    posting_date,
                    500 if is_closed else None,
                    round(asking_price),
                )
            )
            flats.append((len(flats), home, None, 50))
    folder = write_tables(tmp_path, {"flats": flats, "advertisement": adverts})
    for hot_group_threshold in ("1", "100"):
        with settings(spark, {HOT_GROUP_ROWS: hot_group_threshold}):
            assert_same_rows(
                queries.relisting_chains(spark, folder), chains_from_all_pairs(folder)
            )


def test_relisting_thresholds_are_inclusive_and_exact(spark, tmp_path):
    # Each home is first listed on 1 January at 1000 for 2.5 days, so it is removed on 3 January.
    second_listings = [
        ("2017-01-03", "900.00", True),
        ("2017-03-04", "1100.00", True),
        ("2017-01-02", "1000.00", False),
        ("2017-03-05", "1000.00", False),
        ("2017-02-01", "899.99", False),
        ("2017-02-01", "1100.01", False),
    ]
    flats, adverts, expected = [], [], []
    for home, (day, price, is_relisting) in enumerate(second_listings):
        flats += [(home, home, None, 50), (home + 100, home, None, 50)]
        adverts += [(home, "2017-01-01", 2.5, 1000), (home + 100, day, None, price)]
        expected += [(home, home), (home + 100, home if is_relisting else home + 100)]
    folder = write_tables(tmp_path, {"flats": flats, "advertisement": adverts})
    assert_same_rows(
        queries.relisting_chains(spark, folder).select("id", "chain_id"), expected
    )


def reference_clipping(folder):
    condition = "city_id IS NOT NULL AND last_price > 0 AND total_area > 0"
    for (city,), rows in group_listings(folder, ["city_id"], condition).items():
        sqm_prices = np.array([float(r["last_price"]) / r["total_area"] for r in rows])
        passes = 0
        while len(sqm_prices) > 1:
            log_prices = np.log(sqm_prices)
            is_inlier = (
                abs(log_prices - log_prices.mean()) <= 3 * log_prices.std(ddof=1) + 1e-9
            )
            if is_inlier.all():
                break
            sqm_prices = sqm_prices[is_inlier]
            passes = passes + 1
        yield city, len(rows), len(
            sqm_prices
        ), passes, sqm_prices.min(), sqm_prices.max(), sqm_prices.mean()


def test_clipping_matches_reference(spark, any_folder):
    assert_same_rows(
        queries.price_outlier_clipping(spark, any_folder),
        list(reference_clipping(any_folder)),
    )


def test_clipping_removes_outliers_masked_by_larger_ones(spark, tmp_path):
    outliers = [1000 * (1 + Decimal(3) ** n / 1000) for n in range(12)]
    prices = [(1, price) for price in [1000] * 40 + outliers] + [
        (2, 7),
        (3, 0.1),
        (3, 0.1),
        (3, 0.1),
    ]
    folder = write_priced_listings(
        tmp_path, [(city, None, f"{price:.2f}") for city, price in prices]
    )
    expected = list(reference_clipping(folder))
    assert max(passes for _, _, _, passes, *_ in expected) > 5
    assert_same_rows(queries.price_outlier_clipping(spark, folder), expected)


def test_price_index_matches_full_least_squares(spark, any_folder):
    monthly_stats = sql(
        any_folder,
        """SELECT dense_rank() OVER (ORDER BY city_id, rooms) - 1 AS stratum,
                  date_trunc('month', first_day_exposition)::DATE AS month, count(*) AS size,
                  avg(ln(last_price / total_area)) AS level
           FROM flats JOIN advertisement USING (id)
           WHERE city_id + rooms + year(month) IS NOT NULL AND last_price > 0 AND total_area > 0
           GROUP BY city_id, rooms, month""",
    )
    strata, months, counts, mean_log_prices = (
        column.to_numpy() for column in monthly_stats
    )
    unique_months = np.unique(months)
    design = np.hstack(
        [months[:, None] == unique_months, strata[:, None] == np.unique(strata)]
    )
    weighted = design.T * counts.astype(float)
    effects = np.linalg.lstsq(
        weighted @ design, weighted @ mean_log_prices, rcond=1e-12
    )[0]
    expected = [
        (
            month.item(),
            int(counts[months == month].sum()),
            100 * np.exp(effect - effects[0]),
        )
        for month, effect in zip(unique_months, effects)
    ]
    assert_same_rows(queries.mix_adjusted_price_index(spark, any_folder), expected)


def test_price_index_links_only_months_connected_by_strata(spark, tmp_path):
    january, february, march, april = (date(2016, month, 1) for month in (1, 2, 3, 4))
    rows = [
        (1, january, 10),
        (1, march, 20),
        (2, march, 900),
        (2, february, 675),
        (3, april, 5),
    ]
    assert_same_rows(
        queries.mix_adjusted_price_index(spark, write_priced_listings(tmp_path, rows)),
        [
            (january, 1, 100.0),
            (february, 1, 150.0),
            (march, 2, 200.0),
            (april, 1, None),
        ],
    )


def test_price_index_handles_thousands_of_months(spark, tmp_path):
    months = [date(1700 + n // 12, 1 + n % 12, 1) for n in range(4200)]
    # Each city links two consecutive months, so the path from first to last includes every month.
    rows = [
        (city, month, 100 + n) for n, month in enumerate(months) for city in (n, n + 1)
    ]
    expected = [(month, 2, 100.0 + n) for n, month in enumerate(months)]
    assert_same_rows(
        queries.mix_adjusted_price_index(spark, write_priced_listings(tmp_path, rows)),
        expected,
    )


def test_stratified_sample_has_exact_sizes_and_is_representative(spark, any_folder):
    sample = collect_rows(queries.listing_stratified_sample(spark, any_folder))
    flats = collect_rows(sql(any_folder, "SELECT id, city_id, total_area FROM flats"))
    assert len({row[:3] for row in sample} & set(flats)) == len(sample)

    expected = []
    for city, size in collect_rows(
        sql(any_folder, "SELECT city_id, count(*) FROM flats GROUP BY ALL")
    ):
        sample_size = min(size, max(20, ceil(size / 10)))
        expected += [(city, size, size / sample_size)] * sample_size
    assert_same_rows(
        [(city, size, weight) for _, city, _, size, weight in sample], expected
    )

    for max_area in range(20, 200, 5) if flats else []:
        true_count = sum(area is not None and area <= max_area for _, _, area in flats)
        estimate = sum(
            w for _, _, area, _, w in sample if area is not None and area <= max_area
        )
        assert abs(estimate - true_count) / len(flats) <= 4 / sqrt(len(sample))


def test_stratified_sample_is_independent_of_row_order(spark, sample_folder):
    flats_df = read_table(spark, sample_folder, "flats")
    shuffled_df = flats_df.repartition(5, "floor").sortWithinPartitions("total_area")
    assert_same_rows(
        stock.sample_by_locality(shuffled_df), stock.sample_by_locality(flats_df)
    )
