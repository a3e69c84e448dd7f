"""Generate a small synthetic dataset with frequent ties, gaps, nulls and key collisions.

Values are sampled from short lists with a fixed seed, so they often hit boundary conditions. The corrupted
files, pages and payloads are all synthetic test data.
"""

import json
import math
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from fundflow.functions.urls import PAGE_QUERY
from fundflow.plans.master import ISSUER_HOST
from fundflow.schemas import DATASET_TABLES
from tests.support import make_arrow_table

FUNDS = [*range(1, 15), 5_000_000_000]
SECURITIES = [-3, 0, *range(20, 32)]
UNLISTED_IDS = {14, 31}
SYMBOLS = {
    20: "NA",
    21: "USD",
    22: "A.B",
    23: "a.b",
    24: " PAD",
    25: "É",
    26: "null",
    2: "F2.U",
    3: "😀",
    4: "ｚ",
}
NAMES = [
    "Acme Mining Corp",
    "ACME MINING CORP.",
    "Acme Mining Co",
    "Émile & Fils, SA",
    'The "Q" Fund ',
    "",
    "x",
]
NEW_SYMBOLS = [
    "N-A",
    "N^A",
    "N.A",
    "n.a",
    "NEW",
    "NEW ",
    "END^",
    "S/W",
    "A-B",
    "NA",
    *[f"N{n}" for n in range(20)],
]
MIDNIGHT = datetime(2025, 2, 12, tzinfo=UTC)


def write_edge_case_tables(folder: Path, seed: int) -> Path:
    """Generate all tables and write them to ``folder`` as Parquet files."""
    rng = Random(seed)
    history = _generate_history(rng)
    paths, pages = _generate_site_tables(rng)
    urls, responses = _generate_urls_and_responses(rng)
    tables = {
        "stocks": _generate_stocks(rng),
        "etf_holdings": history,
        "etf_urls": urls,
        "broker_assets": _generate_broker_assets(rng),
        "exchange_listings": _generate_exchange_listings(rng),
        "fund_listings": _generate_fund_listings(rng),
        "ignored_funds": [
            (5, "S5"),
            (5, "S5"),
            (6, "S7"),
            (None, "S8"),
            (9, ""),
            (9, None),
            (99, "x"),
            (None, None),
        ],
        "product_paths": paths,
        "product_pages": pages,
        "download_responses": responses,
        "holdings_files": _generate_holdings_files(rng),
        "staged_holdings": _generate_staged_holdings(rng, history),
    }
    tables["posts"] = _generate_posts(Random(seed))
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(DATASET_TABLES[name], rows), folder / f"{name}.parquet"
        )
    return folder


def _symbol(key: int) -> str:
    return SYMBOLS.get(key, f"S{key}")


def _maybe_replace(rng: Random, default, *replacements, chance: float = 0.1):
    return rng.choice(replacements) if rng.random() < chance else default


def _generate_stocks(rng: Random) -> list[tuple]:
    locations = ["North", "South", "unknown", "all", "", None]

    def generate_name(key: int) -> str:
        return _maybe_replace(rng, f"Company {key} Ltd", *NAMES, chance=0.5)

    return [
        (key, _symbol(key), generate_name(key), *rng.choices(locations, k=2), 1900)
        for key in [*FUNDS, *SECURITIES]
        if key not in UNLISTED_IDS
    ]


def _generate_history(rng: Random) -> list[tuple]:
    days = [
        date(2024, 12, 21) + timedelta(days=n)
        for n in range(49)
        if n == 0 or rng.random() < 0.6
    ]
    days += [date(2025, 2, 10), date(2025, 2, 11)]
    prices = dict.fromkeys([*SECURITIES, *FUNDS], 100)
    templates = [rng.sample(SECURITIES, 9), rng.sample(SECURITIES, 4)]
    portfolios = {
        fund: dict.fromkeys(
            [*rng.choice(templates), *rng.sample(FUNDS, rng.choice([0, 0, 1, 2]))], 100
        )
        for fund in FUNDS
    }
    rows, last_snapshots = [], {}
    for day in days:
        split_id = _maybe_replace(rng, None, *SECURITIES, chance=0.2)
        for key, price in prices.items():
            prices[key] = (
                price / 2 if key == split_id else price + rng.choice([0, 1, 2.5])
            )
        for fund, shares in portfolios.items():
            for key in shares:
                shares[key] = (
                    shares[key] * 2
                    if key == split_id
                    else shares[key] + rng.choice([0, 0, 10, 20, -20, 25])
                )
            if (
                rng.random() < 0.15
                or (fund == 12 and day > days[9])
                or (fund == 13 and day < days[-1])
            ):
                continue
            if fund not in last_snapshots or rng.random() < 0.85:
                last_snapshots[fund] = [
                    (
                        key,
                        _generate_measures(
                            rng,
                            num_shares,
                            50 if key == 30 else round(prices[key], 2),
                            len(shares),
                        ),
                    )
                    for key, num_shares in shares.items()
                    if rng.random() < 0.92
                ]
            rows += [
                (fund, key, day, *measures) for key, measures in last_snapshots[fund]
            ]
    return [(3 * index, *row) for index, row in enumerate(rows)]


def _generate_measures(
    rng: Random, num_shares: int, price: float, n_positions: int
) -> tuple:
    return (
        _maybe_replace(rng, num_shares, None, 0, -num_shares, chance=0.05),
        _maybe_replace(rng, round(1 / n_positions, 2), None, 0, -0.1, 0.6),
        _maybe_replace(
            rng, round(num_shares * price, 2), None, 0, -500, 10_000, 10**13
        ),
        _maybe_replace(
            rng,
            price,
            None,
            0,
            -1,
            *[round(price * factor, 2) for factor in (1.05, 1.5, 100)],
        ),
    )


def _generate_staged_holdings(rng: Random, history: list[tuple]) -> list[tuple]:
    doubles = [
        None,
        math.nan,
        math.inf,
        0.0,
        -0.0,
        2.675,
        2.665,
        -0.125,
        5e-7,
        1.5e-6,
        1e6,
        1e18,
        999999.9999995,
    ]
    rows = []
    for row_id in range(150):
        _, etf_id, stock_id, day, *stored_measures = rng.choice(
            history[-60:] + history[:10]
        )
        key = (
            _maybe_replace(rng, etf_id, 1, 2, chance=0.3),
            _maybe_replace(rng, stock_id, None, 77, chance=0.03),
        )
        measures = [
            None if value is None else float(value) for value in stored_measures
        ]
        measures = _maybe_replace(
            rng, measures, rng.choices(doubles, k=4), [0.0] * 4, [-0.0] * 4, chance=0.7
        )
        day = _maybe_replace(rng, day, None, *[date(2025, 2, 20)] * 5, chance=0.2)
        rows += [(row_id, row_id // 3, MIDNIGHT, *key, day, *measures)] * rng.choice(
            [1, 1, 2]
        )
    return rows


def _generate_file_content(rng: Random) -> str | None:
    header = [
        "Ticker",
        *rng.sample(["Name", "Shares", "Weight (%)", "Market Value", "Price"], 5),
    ]
    header += rng.sample(["Sector", "Price", "É", ""], rng.choice([0, 0, 1, 2]))
    tickers = [*map(_symbol, SECURITIES), "NOPE", "nope", "", "-", 'Q"T']
    names = [
        *NAMES,
        "USD CASH",
        " CASHMERE\t",
        "CAD/USD",
        "CASH COLLATERAL",
        "two\nlines",
        "Company 27 Ltd.",
    ]
    numbers = ["1", "10.125", "10.135", "-0.005", "+.5", "7.", " 3.25 ", "0.00005", "0"]

    def generate_field(name: str) -> str:
        if name in ("Ticker", "Name"):
            return rng.choice(tickers if name == "Ticker" else names)
        value = _maybe_replace(
            rng, rng.choice(numbers), "", "NA", "N/A", "NaN", "null", chance=0.04
        )
        return _maybe_replace(
            rng,
            value,
            "1,000.50",
            "1,000.50",
            "-",
            " ",
            "1e3",
            " NA",
            "1" * 19,
            "1" * 9,
            chance=0.02,
        )

    def format_row(fields: list[str]) -> str:
        needs_quotes = [
            any(char in text for char in ",\n") or rng.random() < 0.1 for text in fields
        ]
        return ",".join(
            '"' + text.replace('"', '""') + '"' if q else text
            for text, q in zip(fields, needs_quotes)
        )

    lines = rng.choice(
        [[], ['As of,"Feb 1, 2025"', ""], ["Ticker,Old", "X,1,2,3", " "]]
    ) + [format_row(header)]
    for _ in range(rng.choice([0, 3, 12, 12])):
        fields = [generate_field(name) for name in header]
        lines.append(
            format_row(
                _maybe_replace(
                    rng, fields, fields[:3], fields[:1], [], [*fields, ""], chance=0.06
                )
            )
        )
    newline = rng.choice(["\n", "\r\n"])
    text = (
        rng.choice(["", "\N{ZERO WIDTH NO-BREAK SPACE}"])
        + newline.join(lines)
        + rng.choice(["", newline])
    )
    malformed = [
        None,
        "",
        "\n\n",
        "<html>oops</html>",
        text + '\n"cut ""off',
        text.replace("Shares", "Units"),
    ]
    return _maybe_replace(rng, text, *malformed, chance=0.15)


def _generate_holdings_files(rng: Random) -> list[tuple]:
    rows, previous_file = [], ("1.csv", None)
    for file_id in range(0, 270, 3):
        edge_case_names = [
            "007.old.csv",
            "x.csv",
            ".csv",
            "-1.csv",
            "9" * 19,
            "1",
            "١.csv",
        ]
        new_file = (
            _maybe_replace(rng, f"{rng.choice(FUNDS)}.csv", *edge_case_names),
            _generate_file_content(rng),
        )
        name, content = previous_file = _maybe_replace(rng, new_file, previous_file)
        offset = timedelta(
            minutes=5 * rng.randint(-24, 24), microseconds=rng.choice([0, 0, 1, -1])
        )
        day = date(2025, 2, rng.choice([11, 12, 13]))
        rows += [(file_id * 1_000, name, day, MIDNIGHT + offset, content)] * rng.choice(
            [1, 1, 1, 2]
        )
    return rows


def _generate_urls_and_responses(rng: Random) -> tuple[list[tuple], list[tuple]]:
    hops = dict(
        zip([*FUNDS, 99], [0, 1, 2, 29, 0, 0, 30, 31, 0, 32, 40, 0, 0, 0, 3, 0])
    )
    urls = [(fund, f"u/{fund}/0", "page") for fund in hops] + [
        (20, "loop", "page"),
        (21, "absent", "page"),
    ]
    responses = [("loop", 302, "loop", "moved")]
    for fund, n_hops in hops.items():
        statuses = rng.choices([301, 302, 303, 307, 308], k=n_hops)
        responses += [
            (f"u/{fund}/{hop}", status, f"u/{fund}/{hop + 1}", None)
            for hop, status in enumerate(statuses)
        ]
        status, redirect_url = _maybe_replace(
            rng, (200, None), (302, None), (500, "loop"), (304, "loop"), chance=0.3
        )
        responses.append(
            (f"u/{fund}/{n_hops}", status, redirect_url, _generate_file_content(rng))
        )
    return urls, responses


def _generate_broker_assets(rng: Random) -> list[tuple]:
    def generate_payload() -> str | None:
        asset = {
            "limits": {"status": "active", "symbol": "INNER"},
            "symbol": rng.choice([*NEW_SYMBOLS, *map(_symbol, SECURITIES), 42, ""]),
            "name": _maybe_replace(rng, rng.choice(NAMES), None, chance=0.05),
            _maybe_replace(rng, "exchange", "Exchange", chance=0.05): rng.choice(
                ["X", ""]
            ),
            "status": rng.choice(
                ["active", "active", "active", "inactive", "inactive", "ACTIVE", None]
            ),
        }
        text = json.dumps(asset, ensure_ascii=rng.random() < 0.5)
        malformed = [
            None,
            "",
            text[:-1],
            text + "}",
            text + " x",
            text + ',"a":1',
            f"[{text}]",
            text.replace('"', "'"),
        ]
        return _maybe_replace(rng, text, f" {text}\n", *malformed, chance=0.25)

    return [(row_id, row_id // 4, generate_payload()) for row_id in range(160)]


def _generate_exchange_listings(rng: Random) -> list[tuple]:
    def or_blank(value: str) -> str | None:
        return _maybe_replace(rng, value, None, "", chance=0.08)

    names = [*NAMES, *[f"Company {key} Ltd" for key in SECURITIES]]
    return [
        (
            n,
            n // 2,
            or_blank(rng.choice(NEW_SYMBOLS)),
            or_blank(rng.choice(names)),
            or_blank("North"),
            n,
            or_blank("X"),
        )
        for n in range(100)
    ]


def _generate_fund_listings(rng: Random) -> list[tuple]:
    tickers = [*NEW_SYMBOLS, *[f"FUND{n}" for n in range(9)], "", None]
    return [
        (
            row_id,
            row_id // 2,
            rng.choice(tickers),
            rng.choice(NAMES),
            rng.choice([None, date(1999, 12, 31)]),
        )
        for row_id in range(60)
    ]


def _generate_site_tables(rng: Random) -> tuple[list[tuple], list[tuple]]:
    def generate_link(label: str) -> str:
        ticker = rng.choice(
            ["S1", "F2U", "AB", "ab", "null", "S27", "S28", "S29", "NOPE", ""]
        )
        prefix = rng.choice(
            ["/", "", "./", "../", "//cdn.example/", "https://cdn.example/a/../"]
        )
        quote = rng.choice("\"'")
        return f"<A title='a > b' HREF={quote}{prefix}get?x=1,2&amp;fileName={ticker}_holdings{quote}>{label}</a>"

    def generate_page() -> str | None:
        parts = [
            generate_link("Download Holdings"),
            generate_link("\n <b>Download</b>\t Holdings now"),
            generate_link("download holdings"),
            f"<!-- {generate_link('Download Holdings')} -->",
            f"<SCRIPT>{generate_link('Download Holdings')}</script>",
            '<a data-href="no">Download Holdings</a>',
            '<a href="#" title="Download Holdings">top</a>',
        ]
        return _maybe_replace(rng, "\n".join(rng.sample(parts, 4)), None)

    known_paths = [
        f"/en/funds/{n}{rng.choice(['', '', ' ', ',x', '/'])}" for n in range(30)
    ]
    paths = list(enumerate([*rng.choices(known_paths, k=50), None, "", "/dead"]))
    urls = [ISSUER_HOST + path + PAGE_QUERY for path in known_paths]
    pages = [
        (
            n,
            rng.choice(urls),
            MIDNIGHT + timedelta(days=rng.randint(0, 1)),
            generate_page(),
        )
        for n in range(70)
    ]
    return paths, pages


def _generate_posts(rng: Random) -> list[tuple]:
    tags = "$NA $NA. ($A.B) $a.b's $A.C $S1/$S27 $$USD 9$USD $S10x #S1 $12.50 好$F2.U的".split()
    rows = []
    for post_id in range(900):
        posted_at = MIDNIGHT - timedelta(
            days=rng.choice([0, 1, 9, 9, 9, 17, 58, 60, 60, 60, 61]), hours=post_id % 2
        )
        text = _maybe_replace(rng, " ".join(rng.choices(tags, k=3)), None, "")
        rows += [
            (post_id, posted_at, _maybe_replace(rng, rng.randrange(9), None), text)
        ] * rng.choice([1, 1, 2])
    return rows
