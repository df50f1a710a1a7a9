"""Generate a small edge-case dataset for tests. All data, including the corrupted text, is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clicktraits.schema import EMBEDDING_CHANNELS, CLICK_FIELDS, TARGETS

ROBOT = 7
POPULAR_CREATIVE = 3
ONLY_NULLS_USER = 58
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
DIRTY_VALUES = [
    None,
    "",
    "\\N",
    "\\n",
    " 12",
    "12 ",
    "12\n",
    "1,2",
    '"12"',
    "-4",
    "+4",
    "1e3",
    "3.0",
    "0x1F",
    "007",
    "9" * 18,
    "9" * 19,
    "\N{FULLWIDTH DIGIT ONE}",
    "a\\",
    "x" * 5000,
]

LONG = pa.int64()
INT = pa.int32()
SHORT = pa.int16()
TEXT = pa.string()
DOUBLE_ARRAY = pa.list_(pa.float64())


def _make_table(rows: list[tuple], **types: pa.DataType) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(types, row, strict=True)) for row in rows], pa.schema(types)
    )


def _users(rng: random.Random) -> pa.Table:
    line_numbers = rng.sample(range(0, 10**15, 10**9), 60)
    rows = [
        (
            user_id,
            rng.choice([None, 0, 99, -3]) if user_id % 11 == 5 else rng.randint(1, 9),
            rng.choice([None, 0, 3]) if user_id % 13 == 6 else rng.randint(1, 2),
            "test" if user_id % 4 == 0 else "train",
            line_no,
        )
        for user_id, line_no in enumerate(line_numbers)
    ]
    return _make_table(
        rows, user_id=LONG, age=SHORT, gender=SHORT, split=TEXT, line_no=LONG
    )


def _generate_ads(rng: random.Random) -> pa.Table:
    def maybe_null(value):
        return None if rng.random() < 0.1 else value

    creative_ids = [*range(30), *[POPULAR_CREATIVE] * 45, *rng.choices(range(40), k=30)]
    rows = [
        (
            index * 10**9,
            creative_id,
            maybe_null(rng.randrange(12)),
            (
                DIRTY_VALUES[index]
                if index < len(DIRTY_VALUES)
                else str(rng.randrange(12))
            ),
            maybe_null(rng.randint(1, 3)),
            maybe_null(rng.randrange(4)),
            rng.choice(DIRTY_VALUES) if rng.random() < 0.2 else str(rng.randint(8, 11)),
            "train" if index < 70 else "test",
        )
        for index, creative_id in enumerate(creative_ids)
    ]
    rng.shuffle(rows)
    return _make_table(
        rows,
        line_no=LONG,
        creative_id=LONG,
        ad_id=LONG,
        product_id=TEXT,
        product_category=LONG,
        advertiser_id=LONG,
        industry=TEXT,
        split=TEXT,
    )


def _generate_click_log(rng: random.Random) -> pa.Table:
    """Generate a skewed click log where one user, one creative and one day each cover about a third of the rows."""

    def sample_skewed(hot_value, other_values):
        draw = rng.random()
        return (
            None
            if draw < 0.06
            else hot_value if draw < 0.4 else rng.choice(other_values)
        )

    clicks = [
        (
            sample_skewed(5, [0, 1, 7, 8, 14, 15, 77, 78, 84]),
            sample_skewed(ROBOT, [*range(50), 900, 901]),
            sample_skewed(POPULAR_CREATIVE, range(45)),
            sample_skewed(1, [0, 1, 2, 3, 400]),
        )
        for _ in range(900)
    ]
    clicks += (
        [(8, 9, 10, 1)] * 60
        + [(None, ONLY_NULLS_USER, None, None)] * 2
        + [(3, 57, 777, 2)]
    )
    event_ids = rng.sample(range(0, 2**62, 2**40), len(clicks))
    rows = [
        (event_id, *click, rng.choice(["train", "test"]), rng.randint(1, 16))
        for event_id, click in zip(event_ids, clicks, strict=True)
    ]
    return _make_table(
        rows,
        event_id=LONG,
        **dict.fromkeys(CLICK_FIELDS, LONG),
        split=TEXT,
        delivery=INT,
    )


def _generate_click_csv_lines(rng: random.Random) -> pa.Table:
    headers = [
        "time,user_id,creative_id,click_times",
        BYTE_ORDER_MARK + 'click_times, "creative_id" ,user_id,time\r',
        "time,USER_ID,creative_id,click_times",
        "time,time,creative_id,click_times",
        "time,user_id,creative_id,click_times,",
        "",
        None,
    ]
    body = [
        "1,2,3,4",
        "1,2,3,4",
        ' 1 ,"2", "3" ,-0\r',
        ',\\N,"",-7',
        "",
        "\r",
        BYTE_ORDER_MARK + "\r",
        " ",
        "\r\r",
        "1,2,3",
        "1,2,3,4,",
        "1,2,3,4,5,6,7",
        "1\t2\t3\t4",
        '1,2,3,"',
        '1,2,3," 4"',
        '1,2,3,""4""',
        "1,2,3,4\n",
        "1,2,3,\t4",
        "1,2,3,4.0",
        "1,2,3,-",
        "1,2,3," + "9" * 18,
        "1,2,3," + "9" * 19,
        headers[0],
        BYTE_ORDER_MARK * 2 + "1,2,3,4",
    ]
    rows = []
    for file_id, header in enumerate(headers):
        lines = [header, *body * (4 if file_id == 1 else 1)]
        rows += [
            (file_id, line_no, line)
            for line_no, line in enumerate(lines, 1)
            if line is not None
        ]
    rng.shuffle(rows)
    return _make_table(rows, file_id=LONG, line_no=LONG, line=TEXT)


def _generate_token_vectors(rng: random.Random) -> pa.Table:
    tokens = [
        *map(str, range(-1, 45)),
        "03",
        " 3",
        "3.0",
        "",
        "\N{GRINNING FACE}",
        "\N{FULLWIDTH DIGIT ONE}",
    ]
    rows = [
        (token, feature, [rng.uniform(-2, 1) for _ in range(8)])
        for feature in (*EMBEDDING_CHANNELS, "Industry", "time")
        for token in tokens
        if rng.random() < 0.7
    ]
    return _make_table(rows, token=TEXT, feature=TEXT, vector=pa.list_(pa.float32()))


def _generate_head_weights(rng: random.Random) -> pa.Table:
    rows = [
        (
            fold_index,
            target,
            class_index,
            rng.choice([0.0, 0.5]),
            [rng.uniform(-1, 1) for _ in range(48)],
        )
        for fold_index in range(2)
        for target, num_classes in TARGETS.items()
        for class_index in range(num_classes)
    ]
    rng.shuffle(rows)
    return _make_table(
        rows,
        fold_index=INT,
        target=TEXT,
        class_index=INT,
        bias=pa.float64(),
        weights=DOUBLE_ARRAY,
    )


def _generate_checkpoint_logits(rng: random.Random) -> pa.Table:
    def sample_logits(num_classes: int) -> list[float]:
        shift, scale = rng.choice([(0, 1), (0, 1), (900, 1), (0, 0), (0, 500)])
        return [float(shift + scale * rng.randint(-2, 2)) for _ in range(num_classes)]

    rows = [
        (user_id, fold_index, step, sample_logits(10), sample_logits(2))
        for user_id in [*range(60), 900]
        for fold_index in range(3)
        for step in (10, 20, 30)
        if (user_id % 4 == 0 or user_id % 3 != fold_index) and rng.random() < 0.9
    ]
    # Fold 3 always predicts an age class that no user has, and fold 4 has no dev-set users.
    rows += [
        (user_id, 3, step, [0.0] * 9 + [1.0], [1.0, 0.0])
        for user_id in range(20)
        for step in (10, 20)
    ]
    rows += [(0, 4, 10, sample_logits(10), sample_logits(2))]
    return _make_table(
        rows,
        user_id=LONG,
        fold_index=INT,
        step=INT,
        age_logits=DOUBLE_ARRAY,
        gender_logits=DOUBLE_ARRAY,
    )


def _generate_events(rng: random.Random) -> pa.Table:
    event_types = [
        None,
        "-1",
        "view",
        "View",
        "view ",
        "\N{LATIN SMALL LETTER E WITH ACUTE}",
        "e\N{COMBINING ACUTE ACCENT}",
    ]
    rows = [
        (
            rng.randrange(30),
            rng.choice(
                [None, datetime(2024, 1, 1) + timedelta(microseconds=rng.randrange(3))]
            ),
            rng.choice([None, 1, 1, 1, *range(2, 8)]),
            rng.choice(event_types),
            rng.choice(
                [
                    None,
                    float("nan"),
                    float("inf"),
                    float("-inf"),
                    rng.random(),
                    -rng.random(),
                ]
            ),
        )
        for _ in range(250)
    ]
    rows += [*rows[:20], (5, None, 9, None, float("nan"))]
    return _make_table(
        rows,
        event_id=LONG,
        ts=pa.timestamp("us"),
        user_id=LONG,
        event_type=TEXT,
        value=pa.float64(),
    )


def _generate_documents(rng: random.Random) -> pa.Table:
    whitespace = [
        chr(codepoint) for codepoint in range(0x3001) if chr(codepoint).isspace()
    ]
    texts = [
        None,
        "",
        "".join(whitespace),
        "x".join(whitespace),
        "zero\N{ZERO WIDTH SPACE}width " + BYTE_ORDER_MARK,
        "".join(f"w{index}{rng.choice(whitespace)}" for index in range(300)),
    ]
    return _make_table(list(enumerate(texts)), doc_id=LONG, text=TEXT)


def write(output_dir: Path, seed: int = 0) -> None:
    builders = {
        "users": _users,
        "ads": _generate_ads,
        "click_log": _generate_click_log,
        "click_csv_lines": _generate_click_csv_lines,
        "token_vectors": _generate_token_vectors,
        "head_weights": _generate_head_weights,
        "checkpoint_logits": _generate_checkpoint_logits,
        "events": _generate_events,
        "documents": _generate_documents,
    }
    for name, build in builders.items():
        pq.write_table(
            build(random.Random(f"{seed}{name}")),
            output_dir / f"{name}.parquet",
            row_group_size=200,
        )
