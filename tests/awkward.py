"""Small synthetic source tables with ties, nulls, duplicates, orphan keys and boundary values."""

import random
from datetime import date, datetime, timedelta


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table. Only the sources' guaranteed key constraints hold."""
    rng = random.Random(seed)

    def pick(*values, null_rate=0.06):
        return None if rng.random() < null_rate else rng.choice(values)

    return {**_generate_game_tables(rng, pick), **_generate_housing_tables(rng, pick)}


def _generate_game_tables(rng, pick):
    # Near day, month and year boundaries, and both DST transitions in the test time zone.
    base_times = [
        datetime(2022, 3, 13, 1, 30),
        datetime(2022, 11, 6, 0, 30),
        datetime(2022, 12, 31, 23, 30),
        datetime(2023, 3, 31, 23, 59, 59),
        datetime(2023, 6, 30, 23, 0),
        datetime(2023, 9, 30, 6, 0),
    ]
    purchases = []
    for _ in range(900):
        event_time = rng.choice(base_times) + timedelta(
            days=rng.choice([0, 0, 0, 1, 6, 7, 29, 30]),
            minutes=30 * rng.randrange(4),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        purchases.append(
            (
                pick(*[1] * 9, *range(-2, 18), 2**62),
                pick(10, 10, 10, 10, 20, 20, 30, 40, 50, -7, 99),
                pick(
                    0,
                    -5,
                    0.01,
                    0.02,
                    0.1,
                    0.5,
                    1,
                    1.01,
                    5,
                    10,
                    10,
                    rng.randrange(9999) / 100,
                ),
                pick(event_time),
                event_time + timedelta(hours=rng.choice([-1, 0, 1, 1, 72, 73, 4000])),
            )
        )
    purchases += [
        (*row[:4], row[4] + timedelta(days=rng.randrange(2))) for row in purchases[:60]
    ]
    purchases += [(1, 10, 5, base_times[0], base_times[1])] * 150
    purchases += [(30, 20, 7, None, base_times[2])] * 26 + [
        (31, None, 3, base_times[3], base_times[3])
    ] * 25
    purchases += [
        (None, 60, 2, base_times[4], base_times[4]),
        (3, 70, 0, base_times[4], base_times[4]),
    ]
    rng.shuffle(purchases)
    items = ["sword", "sword", "Sword ", None, "", "щит", "never sold"]
    return {
        "players": [
            (id, pick(1, 1, 2, 3, 4, 9), pick(0, 0, 1, 1, 1, 2)) for id in range(-1, 31)
        ],
        "race": [(1, "elf"), (2, "elf"), (3, "Elf "), (4, None), (5, "unplayed")],
        "item_catalog": list(zip(range(10, 80, 10), items)),
        "purchases": purchases,
    }


def _generate_housing_tables(rng, pick):
    def generate_flat():
        return (
            pick(*[1] * 6, 2, 2, 3, 4, 5, 6, 7, 8, 9, 77),
            pick(1, 1, 1, 1, 2, 3, 4, 5, 88),
            pick(0, 30, 30, 45.5, 45.5, 60, -4, rng.randrange(200, 2000) / 8),
            pick(*[0, 1, 1, 2, 2, 3] * 8, 4, 9),
            pick(*[0, 1, 2] * 12, 5, null_rate=0.4),
            pick(*[2.5, 2.75, 3] * 10, 1, 27, null_rate=0.3),
            pick(5, 5, 9, 16),
            pick(1, 2, 5, 20),
            pick(0, 0, 0, 1),
            pick(0, 0, 0, 1, 2),
            pick(0, 1, 2, null_rate=0.3),
            pick(1, null_rate=0.5),
        )

    def generate_advert():
        base_date = date(
            *rng.choice([(2014, 12, 31), (2016, 1, 30), (2017, 11, 1), (2018, 11, 1)])
        )
        return (
            pick(
                base_date
                + timedelta(days=rng.choice([0, 1, 2, 30, 60, 61, 62, 90, 91, 365]))
            ),
            pick(
                -2,
                0,
                0.5,
                1,
                2.5,
                3.5,
                30,
                30.5,
                31,
                90,
                90.5,
                91,
                180,
                180.5,
                900,
                null_rate=0.2,
            ),
            pick(
                0,
                899.99,
                900,
                1000,
                1000,
                1100,
                1100.01,
                1210,
                1331,
                10 ** rng.randrange(1, 7),
            ),
        )

    flat_attrs = [generate_flat() for _ in range(500)]
    flat_attrs += (
        rng.choices(flat_attrs[:40], k=120)
        + [(1, 1, 45.5, 2, None, None, 9, 2, 0, 0, 1, 1)] * 80
    )
    rng.shuffle(flat_attrs)
    changes = []
    for change_id in rng.sample(range(-50, 5000), 300):
        change_time = pick(datetime(2019, 6, 1) + timedelta(hours=rng.randrange(2000)))
        payload = (
            (1, None, None, None) if rng.random() < 0.2 else (0, *generate_advert())
        )
        changes.append(
            (
                change_id,
                rng.choice([*[700] * 30, *range(670, 730)]),
                change_time,
                *payload,
            )
        )
    changes += rng.choices(changes, k=40)
    rng.shuffle(changes)
    flats = [(id, *attrs) for id, attrs in enumerate(flat_attrs, start=1)]
    adverts = [(id, *generate_advert()) for id in range(20, 715)]
    # Two fast-selling localities: one at the minimum listing count for reporting, one just below.
    flats += [(id, 10 + id % 2, 2, 40, *[None] * 5, 1) for id in range(1000, 1039)]
    adverts += [(id, date(2016, 2, 29), 2.5, 800) for id in range(1000, 1039)]
    cities = [
        "Velmarsk",
        "velmarsk",
        "Twin",
        "Twin",
        None,
        "",
        "Ёлки",
        "Oak",
        "Elm",
        "Ash",
        "Yew",
    ]
    return {
        "flats": flats,
        "advertisement": adverts,
        "advert_changes": changes,
        "city": list(enumerate(cities, start=1)),
        "settlement_type": list(
            enumerate(["town", "village", "Town ", None, "town"], start=1)
        ),
    }
