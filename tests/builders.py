"""Test data builders. All cities, labels and amounts in the tests are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from erario import tables

CUMULATIVE = "DESPESAS LIQUIDADAS ATÉ O BIMESTRE (d)"
BIMESTER = "DESPESAS LIQUIDADAS NO BIMESTRE"
COMMITTED = "DESPESAS EMPENHADAS ATÉ O BIMESTRE (b)"
REVENUE = "RECEITAS REALIZADAS ATÉ O BIMESTRE (b)"
TOTAL = "RREO2TotalDespesas"
INTRA = "RREO2TotalDespesasIntra"

EXPORTED_TABLES = (
    tables.REPORT_RESPONSES,
    tables.REGISTRY_RESPONSES,
    tables.LANDED_LINES,
    tables.INDICATOR_LINES,
    tables.TARGET_CITIES,
    tables.SCHOOL_CENSUS,
    tables.PRICE_INDEX,
    *tables.STAR_TABLES,
)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from dicts or tuples, given a ``Table`` or DDL schema. Omitted columns are null."""
    schema = getattr(schema, "schema", schema)
    return spark.createDataFrame(_to_arrow_table(schema, rows), schema)


def write_export(folder, rows_by_table) -> str:
    """Write every export table as Parquet. Tables missing from ``rows_by_table`` are written empty."""
    for table in EXPORTED_TABLES:
        pq.write_table(
            _to_arrow_table(table.schema, rows_by_table.get(table, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def cell(
    label,
    amount,
    stage=CUMULATIVE,
    code="C1",
    code_field="cod_conta",
    annex="RREO-Anexo 08",
):
    return {
        "anexo": annex,
        code_field: code,
        "conta": label,
        "coluna": stage,
        "valor": amount,
    }


def pull(
    load_seq,
    city_id,
    items,
    period=(2023, 1),
    status=200,
    fetched_at=datetime(2023, 3, 1),
):
    request = {"id_ibge": city_id, "ano": period[0], "periodo": period[1]}
    return {
        **request,
        "load_seq": load_seq,
        "status": status,
        "fetched_at": fetched_at,
        "body": {"items": items},
    }


def entry(city_id, name, population="1000", state="SP", sphere="M", tax_id=None):
    return {
        "cod_ibge": str(city_id),
        "ente": name,
        "uf": state,
        "esfera": sphere,
        "populacao": population,
        "cnpj": tax_id,
    }


def page(load_seq, entries, status=200):
    return {
        "load_seq": load_seq,
        "status": status,
        "fetched_at": datetime(2023, 3, 1),
        "body": {"items": entries},
    }


def make_fact(
    fact_id, city_id, amount, account="ensino", stage=CUMULATIVE, period=202301
):
    return (fact_id, city_id, period, account, "RREO-Anexo 08", stage, Decimal(amount))


def make_facts(*rows):
    """Build facts with sequential IDs from ``(city_id, period, account, amount)`` and an optional stage."""
    return [
        make_fact(n, row[0], row[3], row[2], *row[4:], period=row[1])
        for n, row in enumerate(rows, 1)
    ]


def make_periods(*years):
    return [
        (year * 100 + period, year, period, "antigo")
        for year in years
        for period in range(7)
    ]


def make_indicators(*rows):
    """Build indicator rows from ``(city_id, year, enrolment, early-years IDEB score, socioeconomic index)``.

    Trailing measures may be omitted.
    """
    measure_columns = (
        "total_matriculas_rede_municipal",
        "nota_ideb_anos_iniciais",
        "nivel_socioeconomico_inse",
    )
    return [
        {"id_desempenho": n, "id_ibge": city_id, "ano": year}
        | {
            name: Decimal(value) if isinstance(value, str) else value
            for name, value in zip(measure_columns, measures)
        }
        for n, (city_id, year, *measures) in enumerate(rows, 1)
    ]


def json_line(response) -> str:
    return json.dumps(
        {name: value for name, value in response.items() if name != "fetched_at"}
    )
