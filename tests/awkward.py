"""Generators for a small export of edge cases: nulls, ties, duplicates, invalid numbers and malformed lines.

All data is synthetic, and the corrupted text is intentional. Values are sampled from short lists
so that rare combinations occur even in a few hundred rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from erario import tables
from tests.builders import (
    BIMESTER,
    COMMITTED,
    CUMULATIVE,
    INTRA,
    REVENUE,
    TOTAL,
    json_line,
    page,
    pull,
)

CITY_IDS = list(range(1, 25))
CITY_NAMES = [
    "Alfa",
    "Alfa",
    "alfa",
    "Alfa ",
    "Épsilon",
    "Zeta",
    "Beta",
    "Gama",
    "Delta",
    "Ômega",
    "Ｚ",
    "𝔸",
]
LABELS = [
    *(
        "Educação",
        "EDUCAÇÃO",
        "Educacao",
        "Educac\u0327a\u0303o",
        "Ensino Me\u0301dio",
        "Ensino Médio",
    ),
    *(
        "\tEducação\xa0Infantil\xa0",
        "Educação\r\nInfantil",
        "1.1 - Creche",
        "11 - Creche",
        "(-) MDE",
        "FUNDEB (70%)",
    ),
    *(
        "Saúde",
        "Saúde Infantil",
        "Impostos",
        "Cota-Parte do ICMS",
        "Ensino " + "x" * 93,
        "Ensino " + "x" * 94,
    ),
    *("", " ", "???", None),
]
STAGES = [
    *(
        CUMULATIVE,
        CUMULATIVE,
        CUMULATIVE,
        f" {CUMULATIVE.title()}\xa0",
        BIMESTER,
        COMMITTED,
        REVENUE,
    ),
    *(
        "Despesas Liquidadas",
        "DOTAÇÃO ATUALIZADA",
        "Despesas pagas até o bimestre",
        CUMULATIVE.ljust(51, "."),
        None,
    ),
]
AMOUNTS = [
    *(
        "10",
        "10",
        "10.00",
        "-10",
        "+2.5",
        " 7.01 ",
        "1.005",
        "-1.005",
        "0.004",
        "12e3",
        "1E-2",
        ".5",
        "5.",
    ),
    *(
        "0",
        "-0.0",
        "0e5",
        "12,50",
        "n/d",
        "NaN",
        "Infinity",
        "1d",
        "0x10",
        "1_000",
        "",
        "-",
        "1\n",
        None,
    ),
    *("999999999999999999.99", "999999999999999999.995", "1234567890123456789"),
]
SOURCE_CODES = [
    "C1",
    "C2",
    "c2",
    " C3\t",
    "",
    None,
    TOTAL,
    TOTAL,
    f" {INTRA}\xa0",
    TOTAL.lower(),
]
ACCOUNT_CODES = [
    "ensino",
    "creche",
    "educao",
    "educacao",
    TOTAL,
    INTRA,
    "impostos",
    "FUNDEB_total",
    "saude",
    "folha",
]
SPREADSHEET_VALUES = [
    *("5", "5,25", "4.449951", "-0,5", " 7 ", '"6,1"', '" 6,1 "', "99,95"),
    *("3000000000", "9" * 21, "-", "ND", "", "1,"),
]
ID_FORMATS = ["{}"] * 6 + ["{}.9", " {} ", "{}e0", "-{}", "{}-5", "{}e19", ""]
POPULATIONS = [
    "19999.9",
    "2e4",
    "100000",
    "750000",
    "-1",
    "2147483647.9",
    "2147483648",
    "1,5",
    None,
]


def _generate_report_pulls(choose, first_seq):
    for load_seq in range(first_seq, first_seq + 160):
        code_fields = choose(
            [("cod_conta",)] * 4 + [("co_conta",), ("cod_conta", "co_conta"), ()]
        )
        codes = choose([SOURCE_CODES, SOURCE_CODES, [TOTAL, INTRA]])
        labels = choose([LABELS, LABELS, LABELS[:2]])
        items = [
            {
                "anexo": choose(["RREO-Anexo 08", "RREO-Anexo 02", None]),
                "conta": choose(labels),
                "coluna": choose(STAGES),
            }
            | {"valor": choose(AMOUNTS)}
            | {field: choose(codes) for field in code_fields}
            for _ in range(choose([0, 1, 3, 12, 30, 30]))
        ]
        period = choose(
            [(2022, 0), (2022, 6), (2023, 1), (2023, 1), (2023, 2), (2023, 7)]
        )
        fetched_at = datetime(2023, 1, 1) + timedelta(
            days=choose(range(4)), microseconds=choose([-1, 0, 1])
        )
        city_id = choose([1, 1, 1, 2, 3, 4, 23, 99])
        status = choose([200] * 8 + [429, 500])
        response = pull(load_seq, city_id, items, period, status, fetched_at)
        yield response | choose([{}] * 12 + [{"body": None}, {"body": {"items": None}}])


def _registry_pages(choose, first_seq):
    for load_seq in range(first_seq, first_seq + 12):
        entries = [
            {
                "cod_ibge": choose(ID_FORMATS).format(choose(CITY_IDS)),
                "ente": choose([*CITY_NAMES, None, "n" * 100, "n" * 101]),
                "uf": choose(["SP"] * 6 + ["MG", "𝔸𝔸", "SP ", None]),
                "esfera": choose(["M"] * 8 + ["E", "m", "M ", None]),
                "populacao": choose(POPULATIONS),
                "cnpj": choose(["00000000000100"] * 3 + ["00.000.000/0001-00", None]),
            }
            for _ in range(choose([0, 15, 15, 15]))
        ]
        yield page(load_seq, entries, choose([200] * 5 + [503]))


def _generate_landed_lines(choose):
    lines = [
        ("rreo", json_line(r | {"load_seq": r["load_seq"] // 2}))
        for r in _generate_report_pulls(choose, 0)
    ]
    lines += [
        ("entes", json_line(r | {"load_seq": r["load_seq"] % 9}))
        for r in _registry_pages(choose, 0)
    ]
    mutations = [
        *([lambda text: text] * 14),
        lambda text: text.replace('"10.00"', "10.00")
        .replace('"12e3"', "12e3")
        .replace('"1.005"', "1.005"),
        lambda text: text.replace(
            '"status": 200',
            choose(['"status": "200"', '"status": 200.0', '"state": 200']),
        ),
        lambda text: text.replace('"ano": 2023', '"ano": null'),
        lambda text: choose(
            [
                text[:-1],
                text[: len(text) // 2],
                text + text,
                text + " x",
                f"[{text}]",
                f" {text} ",
            ]
        ),
        lambda text: choose(["", "  ", "\t", "null", "<html></html>"]),
    ]
    indexed_lines = enumerate(lines)
    return [
        ((n * 37) % 173, feed, f"{feed}_{n % 3}.jsonl", choose(mutations)(text))
        for n, (feed, text) in indexed_lines
    ]


def _generate_facts(choose, first_id):
    periods = [
        year * 100 + period
        for year in range(2018, 2022)
        for period in (1, 2, 6, 6, 6, 6)
    ]
    rows = [
        (
            choose([*CITY_IDS[:16], 1, 1, 23, 99, None]),
            choose([*periods, 201606, 202206, 202301, 902106, None]),
            choose([*ACCOUNT_CODES, "ensino", "ensino", "impostos", "Ensino", None]),
            choose(["RREO-Anexo 08", None]),
            choose(
                [CUMULATIVE, CUMULATIVE, CUMULATIVE.title(), BIMESTER, REVENUE, None]
            ),
            Decimal(
                choose(
                    ["10", "10", "10", "40", "-10", "0.01", "0", "2.50"] * 5
                    + ["1234567.89"]
                )
            ),
        )
        for _ in range(1500)
    ]
    rows += [
        (city_id, 202100, "ensino", None, "Despesas Liquidadas", Decimal(city_id % 2))
        for city_id in CITY_IDS[:5]
    ]
    rows += [
        (17, 202106, "educacao", None, CUMULATIVE, Decimal(amount))
        for amount in ("5", "-5")
    ]
    rows += [(17, 202106, TOTAL, None, BIMESTER, Decimal("-70.01"))]
    rows += [(18, None, "educacao", None, CUMULATIVE, Decimal(9))]
    rows += [
        (19, 202106, "ensino", None, BIMESTER, Decimal(4)),
        (20, 202106, INTRA, None, None, Decimal("2469.03")),
    ]
    return [(first_id + 3 * n, *row) for n, row in enumerate(rows + rows[:200])]


def _to_decimal(text):
    return text and Decimal(text)


def _generate_schools(choose):
    for school_id in range(120):
        identifiers = (school_id, choose([2021, 2023]), choose([1, 2, 3, 4, 99, None]))
        network = choose(["Municipal", " MUNICIPAL ", "Estadual", None])
        enrolment = choose([0, -1, 7, 7, 30, 30, 2**31 - 1, None])
        teachers = choose([3, None])
        rates = [
            _to_decimal(choose(["0", "100", "87.5", "999.9", "-0.1", None]))
            for _ in range(3)
        ]
        yield *identifiers, network, enrolment, teachers, *rates


def _generate_cities(choose):
    for city_id in CITY_IDS[:22]:
        name = choose(CITY_NAMES) if city_id < 17 else f"Vila {city_id}"
        state = choose(["SP", "MG"])
        yield city_id, name, state, choose([8, 8, 200, 1234567, 0, None]), choose(
            ["Pequeno"] * 4 + ["Grande", None]
        )


def _generate_accounts(choose):
    yield from [
        ("impostos", "Impostos", True),
        ("ensino", "Ensino", False, True, True),
        ("sem_uso", "Abrigo"),
    ]
    for code in ACCOUNT_CODES[1:6] + ACCOUNT_CODES[8:]:
        name = choose(["Ensino", "SAÚDE", "Saude", "Folha do Magistério"])
        yield code, name, *(
            choose([True, False, False, None]) for _ in tables.LEGAL_FLAGS
        )


def _generate_indicators(choose):
    score_choices = (["4.0", "5.5", "5.5", "6.1", None], ["4.0", None], ["90", None])
    social_choices = (
        ["4.99", "4.5", "4.5", "5", "-0.01", None],
        ["50", "100", None],
        ["0.7", "0.8", None],
    )
    for n, city_id in enumerate([*CITY_IDS[:16], 99, None, None]):
        for year in range(2018, 2022):
            enrolment = choose([8, 8, 8, 8, 200, 0, None])
            measures = [
                _to_decimal(choose(values)) for values in score_choices + social_choices
            ]
            yield 1000 * n + year - 2000, city_id, year, enrolment, *measures
