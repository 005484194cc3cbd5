"""Generate a small random catalogue with frequent edge cases.

All data is synthetic, including the deliberately malformed lines. Values are drawn from short
lists so that ties, name collisions, duplicate ids and boundary values occur often.
"""

from random import Random

from tests.support import INFINITY, NAN, make_timestamp

TITLE_IDS = [f"tt{number}" for number in range(880, 1100)]
PERSON_IDS = [f"nm{number}" for number in range(60, 150)]

TYPES = ["movie"] * 9 + [
    "short",
    "short",
    "tvEpisode",
    "tvMovie",
    "Movie",
    "movie ",
    "",
    None,
]
TITLES = [
    "Last Night",
    "last  night ",
    " LAST NIGHT",
    "Night, night: the RETURN!",
    "Nightfall",
    "Alpha",
    "alpha",
    '"Beta',
    "Café",
    "Café",
    "～",
    "\U0001f3ac",
    "NULL",
    "\\",
    " ",
    "",
    None,
]
NAMES = [
    "Ann Lee",
    "ann  lee ",
    "Anne Lee",
    "An Lee",
    "Ann Lea",
    "Ann eLe",
    "nn Lee",
    "Bo",
    "B",
    "o",
    "B\U0001f3ac",
    "\U0001f3ac",
    "Zöe",
    "Zöe",
    "Zoe",
    "x" * 300,
    "x" * 299,
    " ",
    "",
    None,
]
YEARS = [
    -5,
    1899,
    1900,
    1909,
    1989,
    1990,
    1999,
    2000,
    *range(2009, 2023),
    70000,
    None,
    None,
]
RUNTIMES = [-1, 0, 1, *range(88, 100), 130, 5000, 2**31 - 1, None, None, None]
GENRES = [
    "Drama",
    "Drama",
    "Drama",
    "Comedy",
    "Comedy",
    "War",
    "Noir",
    "drama",
    " Drama",
]
RATINGS = [
    1.0,
    5.5,
    7.1,
    7.4,
    7.5,
    7.5,
    8.0,
    8.0,
    9.25,
    10.0,
    0.0,
    62.0,
    NAN,
    INFINITY,
    -INFINITY,
]
VOTES = [-1, 0, 1, 99, 100, 100, 65_536, 499_999, 500_000, 500_000, 900_000, 2**31 - 1]
MALFORMED_FIELDS = [
    "",
    "\\N",
    " 12",
    "1.0",
    "2147483648",
    "7,5",
    "nan",
    "+12",
    "007",
    "7.5f",
    ",",
]

# Intervals between a title's updates, and delays from update to publication, in seconds.
UPDATE_INTERVALS = [
    0,
    1,
    60,
    60,
    600,
    600,
    1799,
    1800,
    1800,
    1801,
    3600,
    90_000,
    700_000,
]
PUBLISH_DELAYS = [0, 1, 5, 5, 5, 3600, 50_000, 86_400, 86_400.001, 500_000]


def generate_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for all nine tables, keyed by table name."""
    random = Random(seed)
    table_specs = {
        "title_basics": (_random_title, 420),
        "title_ratings": (_random_rating, 380),
        "title_crew": (_random_crew, 300),
        "name_basics": (_random_person, 170),
    }
    tables = {"rating_updates": _generate_feed(random)}
    for name, (make_row, count) in table_specs.items():
        stored_rows = [make_row(random) for _ in range(count)]
        incoming_rows = [make_row(random) for _ in range(count // 2)] + stored_rows[
            -15:
        ]
        tables[name] = _number_with_gaps(
            random, stored_rows + random.sample(stored_rows, 10)
        )
        tables[f"{name}_tsv"] = _number_with_gaps(
            random, _generate_lines(random, name, incoming_rows)
        )
    return tables


def _random_list(
    random: Random, values: list[str], sizes=(0, 1, 1, 1, 2, 2, 3)
) -> list[str] | None:
    if random.random() < 0.1:
        return None
    items = random.choices(values, k=random.choice(sizes))
    if random.random() < 0.15:
        items.insert(random.randint(0, len(items)), random.choice(["", "\\N"]))
    return items


def _random_title(random: Random) -> tuple:
    field_choices = (
        TITLE_IDS,
        TYPES,
        TITLES,
        TITLES,
        [0, 0, 0, 1, 2],
        YEARS,
        YEARS,
        RUNTIMES,
    )
    return (
        *map(random.choice, field_choices),
        _random_list(random, GENRES, (0, 1, 1, 2, 2, 3, 9)),
    )


def _random_rating(random: Random) -> tuple:
    return tuple(map(random.choice, (TITLE_IDS, RATINGS, VOTES)))


def _random_crew(random: Random) -> tuple:
    """Generate a crew row: usually a small cluster, else a large overlapping crew or a hot key."""
    draw = random.random()
    if draw < 0.05:
        crew_lists = [
            random.sample(PERSON_IDS[:55], random.randint(4, 11)) for _ in range(2)
        ]
    elif draw < 0.08:
        crew_lists = [PERSON_IDS[20:26], PERSON_IDS[24:34]]
    elif draw < 0.3:
        crew_lists = [
            PERSON_IDS[:1],
            _random_list(random, PERSON_IDS[:60] + PERSON_IDS[1:2] * 30),
        ]
    else:
        start = random.choice([*range(0, 64, 2), 72, 78, 84, 89])
        crew_lists = [
            _random_list(random, PERSON_IDS[start : start + 5]) for _ in range(2)
        ]
    return (random.choice(TITLE_IDS), *crew_lists)


def _random_person(random: Random) -> tuple:
    field_choices = (PERSON_IDS, NAMES, [1950, 1950, 2012, None], [1940, 2012, None])
    array_fields = (
        _random_list(random, ["writer", "editor"]),
        _random_list(random, TITLE_IDS),
    )
    return (*map(random.choice, field_choices), *array_fields)


def _generate_lines(random: Random, table_name: str, rows: list[tuple]) -> list[tuple]:
    """Format rows as (file name, TSV line) pairs, corrupting some lines in every second file."""
    lines = []
    for index, row in enumerate(rows):
        file_no = index * 6 // len(rows)
        fields = [_format_field(value) for value in row]
        corruption_draw = random.random() if file_no % 2 else 1
        if corruption_draw < 0.3:
            fields[random.randrange(len(fields))] = random.choice(MALFORMED_FIELDS)
        elif corruption_draw < 0.45:
            fields = random.choice(
                [[], ["", ""], fields[:-1], fields + ["x"], fields + ["", ""]]
            )
        lines.append((f"{table_name}.{file_no}.tsv", "\t".join(fields)))
    return lines


def _format_field(value) -> str:
    if value is None:
        return "\\N"
    if isinstance(value, list):
        return ",".join(value) or ","
    if isinstance(value, float):
        return str(value).replace("nan", "NaN").replace("inf", "Infinity")
    return str(value)


def _generate_feed(random: Random) -> list[tuple]:
    events = []
    for tconst in random.sample(TITLE_IDS, 70) + ["tt0"]:
        event_seconds = random.randrange(100_000)
        for _ in range(400 if not events else random.choice([1, 1, 2, 5, 12, 40])):
            event_seconds += random.choice(UPDATE_INTERVALS)
            rating = random.choice(RATINGS + [8.0] * 12)
            published_at = make_timestamp(
                seconds=event_seconds + random.choice(PUBLISH_DELAYS)
            )
            events.append(
                (
                    tconst,
                    rating,
                    random.choice(VOTES),
                    make_timestamp(seconds=event_seconds),
                    published_at,
                )
            )
    random.shuffle(events)
    updates = [(update_id, *event) for update_id, event in enumerate(events, 10**10)]
    updates += random.choices(updates, k=100)
    random.shuffle(updates)
    return updates


def _number_with_gaps(random: Random, rows: list[tuple]) -> list[tuple]:
    numbered_rows = [(2**32 + 3 * index, *row) for index, row in enumerate(rows)]
    random.shuffle(numbered_rows)
    return numbered_rows
