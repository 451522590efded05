"""Synthetic test data. All users, products, titles and malformed lines are fictional."""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from nextclick.config import SHOP_MODULES
from nextclick.sources.tables import LOG_COLUMNS

TEXT = pa.string()
_ARROW_TYPES = {"string": TEXT, "double": pa.float64(), "int": pa.int32()}
_LOG = {name: _ARROW_TYPES[dtype] for name, dtype in LOG_COLUMNS.items()}
SCHEMAS = {
    "train_log": _LOG,
    "test_log": _LOG,
    "holdout_log": _LOG,
    "log_lines": {
        "line_id": pa.int64(),
        "dataset": TEXT,
        "shard": TEXT,
        "raw_line": TEXT,
    },
    "pair_scores": {
        "userid": TEXT,
        "product_id": TEXT,
        "model_no": pa.int32(),
        "score": pa.float64(),
    },
    "class_scores": {
        "userid": TEXT,
        "model_no": pa.int32(),
        "probs": pa.list_(pa.float64()),
    },
    "class_products": {"class_no": pa.int64(), "product_id": TEXT},
    "city_aliases": {"spelling": TEXT, "city": TEXT},
    "tier_lists": {"tier": pa.int64(), "cities": pa.list_(TEXT)},
    "title_rules": {"rule_name": TEXT, "needle": TEXT, "start_at": pa.int32()},
    "events": {
        "ts": pa.timestamp("us"),
        "user_id": pa.int64(),
        "event_type": TEXT,
        "props": TEXT,
    },
    "coded_log": {
        **dict.fromkeys(["dataset", "userid", "eventtime", "title_code"], TEXT),
        **dict.fromkeys(["uaos_code", "nettype_code"], pa.int64()),
    },
    "category_codes": {"column_name": TEXT, "category": TEXT, "code": pa.int64()},
}

A = "201800000001"
B = "201900000002"
C = "202000000003"
D = "202000000004"
E = "202000000005"

LOOKUPS = {
    "city_aliases": [
        ("Jia", "甲城"),
        ("Bing", "丙城"),
        ("Ding", "丁城"),
        ("Yi市", "乙城"),
    ],
    "tier_lists": [
        (1, ["甲城", "戊城", "甲城"]),
        (2, ["乙城", None]),
        (3, ["丙城", "戊城"]),
    ],
    "title_rules": [
        ("accident", "意外", -3),
        ("shanghai", "上海", 1),
        ("travel", "旅游", 3),
        ("safe", "青岭守护", 1),
        ("pet", "青岭萌宠", 1),
        ("pet", "萌宠", 1),
        ("home", "青岭安居", 1),
        ("child", "少儿", 1),
        ("women", "女", None),
        ("women", "母", None),
        ("car", "车", None),
        ("car", "驾", None),
        ("sale", "5%.*", None),
    ],
    "class_products": [(0, C), (1, A), (2, "99999999999"), (3, B)],
}


def write_table(path, name, rows):
    """Write tuple or dict rows to Parquet using the schema of table ``name``."""
    schema = pa.schema(SCHEMAS[name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(data_dir, tables, table_names=SCHEMAS):
    """Write tables to ``data_dir``. Lookups default to ``LOOKUPS`` and other tables to empty."""
    for name in table_names:
        write_table(
            f"{data_dir}/{name}.parquet", name, tables.get(name, LOOKUPS.get(name, []))
        )
    return str(data_dir)


def payload(module="hczoi_good_best", product=A):
    values = ["x", "x", "x", module, "x", "x", product]
    return "\x02".join(
        f"k{i}" if v is None else f"k{i}\x03{v}" for i, v in enumerate(values)
    )


def click(userid, logdate, product, module="hczoi_good_best", **columns):
    row = {"eventname": "h320057", "eventbody": payload(module, product)}
    return {**row, "userid": userid, "logdate": logdate, **columns}


def view(userid, logdate, **columns):
    return {"eventname": "view", "userid": userid, "logdate": logdate, **columns}


def line(row, **raw_fields):
    """Serialize a log row as a shard file line; ``raw_fields`` override fields verbatim."""
    fields = {
        name: "\\N" if row.get(name) is None else str(row[name]) for name in LOG_COLUMNS
    }
    return "\x01".join({**fields, **raw_fields}.values())


def to_log_lines(**logs):
    """Build ``log_lines`` rows, distributing each dataset's lines across two shards."""
    dataset_lines = [
        (dataset, text) for dataset, lines in logs.items() for text in lines
    ]
    return [
        (i, dataset, f"00000{i % 2}_0", text)
        for i, (dataset, text) in enumerate(dataset_lines)
    ]


def make_worked_example_tables():
    """Build logs small enough to compute all features and metrics by hand."""
    columns = ("title", "city", "nettype", "uaos")
    clicks = [
        ("u1", 20200402, A, "good_best", "综合意外险", "甲城市", "Wifi", "Android"),
        ("u1", 20200405, A, "good_best", "综合意外险", "Jia", "wifi", "Android"),
        ("u1", 20200420, B, "good_trip", "境内旅游意外险", "Bing", "4G", "iOS"),
        ("u1", 20200421, A, "good_best", "综合意外险", "甲城市", "wifi", "Android"),
        ("u1", 20200425, D, "good_fitness", "上海医疗险", "甲城市", "wifi", "Android"),
        ("u2", 20200422, A, "good_best", "综合意外险", "乙城市", "4G", "iOS"),
        ("u2", 20200423, B, "good_trip", "境内旅游意外险", "乙城市", "4G", "iOS"),
        ("u2", 20200424, C, "good_estate", "青岭萌宠险", "乙城市", "4G", "iOS"),
        ("u2", 20200430, D, "good_fitness", "上海医疗险", "乙城市", "4G", "iOS"),
        ("u3", 20200410, C, "good_estate", "青岭萌宠险", None, None, "Android"),
        ("u3", 20200411, B, "banner", "首页", None, None, "Android"),
        ("u4", 20200428, E, "good_special", "少儿母婴险", "Ding", "4G", "iOS"),
    ]
    train = [
        click(
            user,
            day,
            product,
            f"hczoi_{module}",
            eventtime=str(day),
            **dict(zip(columns, rest)),
        )
        for user, day, product, module, *rest in clicks
    ]
    train.append(
        view(
            "u2", 20200403, title="首页", city="乙城市", nettype="4G", uaos="Windows 10"
        )
    )
    test = [click("t1", 20200415, A, title="新品", city="Jia"), view("t2 ", 20200401)]
    return {"train_log": train, "test_log": [*test, click("t3", 20200422, A)]}


def make_synthetic_product_id(number):
    return f"2019000000{number:02d}"


def make_learnable_tables(n_train=300, n_test=40):
    """Build logs for four user groups, each clicking its own three of the twelve products.

    Each user's history contains two of the three. Any fixed top-3 list has a hit rate of 0.25,
    while a trained model can reach 1.
    """

    def make_clicks(prefix, n_users, is_label_period):
        return [
            click(
                f"{prefix}{user}",
                (20200421 if is_label_period else 20200410) + product % 3,
                make_synthetic_product_id(product),
                title=f"page {product}",
                eventtime=f"2020-04-10 10:00:0{(product + user // 12) % 3}",
                nettype=("wifi", "4G")[user % 2],
            )
            for user in range(n_users)
            for product in range(3 * (user % 4), 3 * (user % 4) + 3)
            if is_label_period or product % 3 != user % 3
        ]

    train = make_clicks("u", n_train, False) + make_clicks("u", n_train, True)
    test = make_clicks("t", n_test, False)
    return {
        "train_log": train,
        "test_log": test,
        "holdout_log": make_clicks("t", n_test, True),
        "log_lines": to_log_lines(
            train=[*map(line, train), "cut off"], test=map(line, test)
        ),
    }


def make_edge_case_tables(seed=7):
    """Generate random edge-case rows with duplicates and skew (one user has a third of them)."""
    rng = random.Random(seed)
    choice = rng.choice
    user_ids = [
        None,
        "",
        " ",
        "U1",
        "u1 ",
        "a,b",
        'say "hi"',
        "back\\slash",
        "#1",
        "\\N",
        "userid",
    ]
    products = [A, B, C, D, E, "00190000006", "09180000000007", "100000000000"]
    invalid_products = [
        None,
        "",
        "2018000001",
        "201800000000001",
        f"{A}\r",
        "２０１８００００００１",
    ]
    titles = [
        *[
            None,
            "",
            "\\N",
            "N",
            "a.b",
            "a b",
            "a_b",
            "a_b_1",
            "a_b__7",
            " 女 ",
            "意外",
            "意外险",
        ],
        *["😀😀旅游", "😀意外😀", "￮", "é", "é", "青岭萌宠母子驾车意外险", "55%off"],
        *["5%.* off", '"上海"', "上海\t", "少儿" + "长" * 3000 + "车"],
    ]
    times = [
        *[None, "\\N", "2020-04-05", "2020-04-31 10:00:00", "2020-04-05 24:00:00"],
        *["2020-03-08 02:30:00", "2020-04-05 10:00:00 ", "2020-4-5 10:00:00"],
        *[
            f"2020-04-{day:02d} 10:{minute:02d}:00"
            for day in (5, 22)
            for minute in (0, 30, 59)
        ],
    ]
    days = [None, 20200330, 20200402, 20200410, 20200420, 20200421, 20200425, 20200501]

    def make_user_id(prefix):
        return choice(["guest", choice(user_ids), f"{prefix}{rng.randrange(60)}"])

    def make_event_body():
        module = choice(
            [*SHOP_MODULES * 2, "hczoi_banner", "home", "HCZOI_good_best", "", None]
        )
        body = payload(module, choice(products * 4 + invalid_products))
        malformed = [
            None,
            "",
            body[:24],
            body[:38],
            "\x02" + body,
            body + "\x03extra\x02",
        ]
        return choice([body] * 20 + malformed + ["x" * 30_000 + body])

    def make_log(prefix, n_rows):
        rows = [
            {
                "province": choice([None, "", "\\N", "东省", "西省"]),
                "city": choice(
                    [
                        None,
                        "",
                        "市",
                        "甲城市",
                        "甲城市市",
                        "Jia",
                        "jia",
                        "Yi市",
                        "戊城",
                        "乙城",
                    ]
                ),
                "eventbody": make_event_body(),
                "eventname": choice(
                    ["h320057"] * 8 + ["H320057", "h320057 ", "view", "\\N", None]
                ),
                "eventtime": choice(times),
                "lat": choice([None, 0.0, -12.5]),
                "nettype": choice(
                    [None, "", "\\N", "N", "Wifi", "wifi", "WIFI", "4G", "2.5G"]
                ),
                "title": choice([*titles, f"only {prefix}"]),
                "uaos": choice(
                    [None, "Win", "Windows 7", "windows", "Mac OS", "Mac_OS", prefix]
                ),
                "userid": make_user_id(prefix),
                "logdate": choice(days),
            }
            for _ in range(n_rows)
        ]
        return rows + rows[:20] * 3

    def make_lines(rows):
        numbers = [
            "1e3",
            ".5",
            "5.",
            "+1.5E-2",
            "",
            ".",
            "1e",
            "NaN",
            "1d",
            " 1",
            "0x1",
            "１",
        ]
        dates = [
            "+20200402",
            "020200402",
            "",
            "2147483647",
            "2147483648",
            "-5",
            "2020.0",
            "1 ",
        ]
        malformed = [
            line(rows[0])[:40],
            line(rows[1]) + line(rows[2]),
            line(rows[3]) + "\x01",
            " ",
        ]
        return [
            *map(line, rows),
            *[
                line(choice(rows), **{choice(["lat", "lgt"]): number})
                for number in numbers
            ],
            *[line(choice(rows), logdate=date) for date in dates],
            *malformed,
            "",
        ]

    def make_probs():
        probs = [choice([0.0, 0.125, 0.25, 0.5]) for _ in LOOKUPS["class_products"]]
        invalid_probs = [
            [*probs[1:], value] for value in (None, math.nan, math.inf, -math.inf)
        ]
        return choice(
            [probs] * 12 + [None, [], probs[1:], [*probs, 0.5], *invalid_probs]
        )

    scores = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -3.0, 0.5, 0.5, 1e300]
    props = [
        None,
        "",
        "{",
        "[1]",
        '[{"k": 1}]',
        "{'k': 1}",
        '{"k": "1"}',
        '{"k": 1.5}',
        '{"K": 1}',
    ]
    props += [
        '{"k": null}',
        '{"a": {"k": 1}}',
        *[f'{{"k": {k}}}' for k in (-1, 2, 9, 10, 11)] * 2,
    ]
    timestamps = [
        None,
        datetime(2024, 1, 20, 23, 59, 59),
        datetime(2024, 1, 21),
        datetime(2024, 2, 1),
    ]
    codes = [None, -1, 0, 7, 2**40]
    title_codes = [
        None,
        "",
        "7",
        "title_07",
        "TITLE_7",
        "title_7 ",
        "title_７",
        f"title_{2**70}",
    ]
    title_codes += [f"title_{code}" for code in codes]
    return {
        "train_log": make_log("u", 900),
        "test_log": make_log("t", 300),
        "holdout_log": make_log("t", 300),
        "log_lines": to_log_lines(
            train=make_lines(make_log("u", 60) + make_log("n", 60)),
            test=make_lines(make_log("t", 40)),
        ),
        "pair_scores": [
            (
                make_user_id("u"),
                choice([None, "", "retired", *products]),
                rng.randrange(5),
                score,
            )
            for score in [
                choice([*scores, rng.random(), rng.random()]) for _ in range(900)
            ]
        ],
        "class_scores": [
            (make_user_id("u"), rng.randrange(5), make_probs()) for _ in range(300)
        ],
        "events": [
            (
                choice(timestamps),
                choice([None, *range(30)]),
                choice(["click", "click", "Click", None]),
                prop,
            )
            for prop in props * 30
        ],
        "coded_log": [
            (
                "train",
                make_user_id("u"),
                choice(times),
                code,
                choice(codes),
                choice(codes),
            )
            for code in title_codes * 9
        ],
        "category_codes": [
            (column, choice(titles[1:]), choice(codes[1:]))
            for column in ["title", "uaos", "nettype"] * 6
        ],
    }
