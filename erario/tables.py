"""Schemas, keys and constraints for the source feeds and the star schema.

Column names follow the Portuguese sources: ``id_ibge`` is a city ID, ``uf`` a state, ``ano`` a
year, ``periodo`` a bimester (0 for the annual accounts), ``conta`` an account label, ``coluna`` or
``estagio_orcamentario`` a budget stage and ``valor`` an amount.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Field:
    """A column definition: SQL type, default value and the constraints enforced on new rows."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: str = "NULL"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``key`` is the primary key, generated by the store if ``surrogate`` is set. ``unique`` is an
    additional natural key. ``dimensions`` are the tables referenced by foreign keys. ``lineage`` lists
    optional columns that identify a row's source response.
    On disk, the table has one directory per ``partition_by`` value and is hash-bucketed on ``bucket_by``
    once it is large, with rows sorted by ``sort_by``.
    """

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    surrogate: bool = False
    unique: tuple[str, ...] = ()
    dimensions: tuple[Table, ...] = ()
    lineage: tuple[Field, ...] = ()
    partition_by: str | None = None
    bucket_by: str | None = None
    sort_by: tuple[str, ...] = ()

    @property
    def partitioning(self) -> list[str]:
        return [self.partition_by] if self.partition_by else []

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def traced_columns(self) -> list[str]:
        return [field.name for field in self.fields + self.lineage]

    @property
    def schema(self) -> str:
        return _to_schema_ddl(self.fields)

    @property
    def traced_schema(self) -> str:
        return _to_schema_ddl(self.fields + self.lineage)

    def field(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]


def _to_schema_ddl(fields: tuple[Field, ...]) -> str:
    return ", ".join(f"{field.name} {field.type}" for field in fields)


def item_type_ddl(item_fields: tuple[str, ...]) -> str:
    """Return the DDL type of a response item. Items arrive untyped, so every field is a string."""
    return f"struct<{', '.join(f'{name}: string' for name in item_fields)}>"


def body_type_ddl(item_fields: tuple[str, ...]) -> str:
    """Return the DDL type of a response body."""
    return f"struct<items: array<{item_type_ddl(item_fields)}>>"


REPORT_ITEM_FIELDS = ("anexo", "cod_conta", "co_conta", "conta", "coluna", "valor")
REGISTRY_ITEM_FIELDS = ("cod_ibge", "ente", "uf", "esfera", "populacao", "cnpj")

_LOAD_SEQ = Field("load_seq", "bigint")
_ITEM_POS = Field("item_pos", "int")
_REQUEST_FIELDS = (
    Field("id_ibge", "bigint"),
    Field("ano", "int"),
    Field("periodo", "int"),
)

# Source tables. ``load_seq`` is unique within a feed and increases with each load.

# A request with no annex fetches all annexes.
REPORT_REQUESTS = Table(
    "report_requests",
    (
        _LOAD_SEQ,
        *_REQUEST_FIELDS,
        Field("annex", "string"),
        Field("attempt", "int", default="1"),
    ),
    key=("load_seq",),
)

REPORT_RESPONSES = Table(
    "report_responses",
    (
        _LOAD_SEQ,
        *_REQUEST_FIELDS,
        Field("status", "int"),
        Field("fetched_at", "timestamp_ntz"),
        Field("body", body_type_ddl(REPORT_ITEM_FIELDS)),
    ),
    key=("load_seq",),
)

REGISTRY_RESPONSES = Table(
    "entity_responses",
    (
        _LOAD_SEQ,
        Field("status", "int"),
        Field("fetched_at", "timestamp_ntz"),
        Field("body", body_type_ddl(REGISTRY_ITEM_FIELDS)),
    ),
    key=("load_seq",),
)

LANDED_LINES = Table(
    "landed_lines",
    (
        Field("line_id", "bigint"),
        Field("feed", "string"),
        Field("file_name", "string"),
        Field("raw_line", "string"),
    ),
    key=("line_id",),
)

INDICATOR_LINES = Table(
    "indicator_lines",
    (
        Field("line_id", "bigint"),
        Field("dataset", "string"),
        Field("file_name", "string"),
        Field("raw_line", "string"),
    ),
    key=("line_id",),
)

TARGET_CITIES = Table("target_cities", (Field("id_ibge", "bigint"),), key=("id_ibge",))

SCHOOL_CENSUS = Table(
    "censo_escolas",
    (
        Field("id_escola", "bigint"),
        Field("ano", "int"),
        Field("id_ibge", "bigint"),
        Field("rede", "string"),
        Field("matriculas", "int"),
        Field("docentes", "int"),
        Field("taxa_aprovacao", "decimal(4,1)"),
        Field("taxa_reprovacao", "decimal(4,1)"),
        Field("taxa_abandono", "decimal(4,1)"),
    ),
    key=("id_escola", "ano"),
)

PRICE_INDEX = Table(
    "indice_precos",
    (
        Field("id_indice", "bigint"),
        Field("ano", "int"),
        Field("indice", "decimal(8,2)"),
    ),
    key=("id_indice",),
)

# Star schema tables.

CITIES = Table(
    "dim_municipio",
    (
        Field("id_ibge", "bigint", required=True),
        Field("nome_municipio", "string", required=True, max_length=100),
        Field("uf", "string", required=True, max_length=2),
        Field("populacao", "int"),
        Field("porte_municipio", "string", max_length=50),
        Field("cnpj", "string", max_length=14),
    ),
    key=("id_ibge",),
    lineage=(_LOAD_SEQ,),
    bucket_by="id_ibge",
)

PERIODS = Table(
    "dim_tempo",
    (
        Field("id_tempo", "bigint", required=True),
        Field("ano", "int", required=True),
        Field("periodo_cod", "int", required=True),
        Field("periodo_rotulo", "string", required=True, max_length=30),
    ),
    key=("id_tempo",),
    lineage=(_LOAD_SEQ,),
)

# In order: tax base, education, teacher pay, health, social assistance, payroll.
LEGAL_FLAGS = (
    "is_base_receita_25",
    "is_despesa_mde",
    "is_fundeb_70",
    "is_despesa_saude",
    "is_bloco_assistencia",
    "is_gasto_pessoal",
)

ACCOUNTS = Table(
    "dim_legislacao_contas",
    (
        Field("cod_conta", "string", required=True, max_length=100),
        Field("nome_conta", "string", required=True),
        *(Field(flag, "boolean", default="false") for flag in LEGAL_FLAGS),
    ),
    key=("cod_conta",),
    lineage=(_LOAD_SEQ,),
    bucket_by="cod_conta",
)

# Marks a store that has been migrated to accent-folded account keys. Later loads use the same key format.
FOLDED_KEYS_MARKER = "accounts/fold_accents"

FISCAL_FACTS = Table(
    "fato_fiscal",
    (
        Field("id_fato", "bigint", required=True),
        Field("id_ibge", "bigint"),
        Field("id_tempo", "bigint"),
        Field("cod_conta", "string", max_length=100),
        Field("anexo_origem", "string", max_length=50),
        Field("estagio_orcamentario", "string", max_length=50),
        Field("valor", "decimal(20,2)", required=True),
    ),
    key=("id_fato",),
    surrogate=True,
    dimensions=(CITIES, PERIODS, ACCOUNTS),
    lineage=(_LOAD_SEQ, _ITEM_POS),
    partition_by="id_tempo",
    bucket_by="id_ibge",
    sort_by=("id_ibge",),
)

# Revenue and other expenses are stored separately so that reports do not count them as education spending.
COMPLEMENTARY_FACTS = replace(FISCAL_FACTS, name="fato_complementar")

INDICATORS = Table(
    "fato_indicadores_desempenho",
    (
        Field("id_desempenho", "bigint", required=True),
        Field("id_ibge", "bigint"),
        Field("ano", "int", required=True),
        Field("total_matriculas_rede_municipal", "int"),
        Field("nota_ideb_anos_iniciais", "decimal(3,1)"),
        Field("nota_ideb_anos_finais", "decimal(3,1)"),
        Field("taxa_aprovacao_media", "decimal(5,2)"),
        Field("nivel_socioeconomico_inse", "decimal(4,2)"),
        Field("cobertura_atencao_basica", "decimal(5,2)"),
        Field("idhm_longevidade", "decimal(4,3)"),
        Field("familias_cadastro_unico", "int"),
        Field("total_servidores_ativos", "int"),
    ),
    key=("id_desempenho",),
    surrogate=True,
    unique=("id_ibge", "ano"),
    dimensions=(CITIES,),
    bucket_by="id_ibge",
)

STAR_TABLES = (CITIES, PERIODS, ACCOUNTS, FISCAL_FACTS, COMPLEMENTARY_FACTS, INDICATORS)

# Audit and control tables that loads maintain alongside the star schema.

REJECTS = Table(
    "rejects",
    (
        Field("table_name", "string"),
        _LOAD_SEQ,
        _ITEM_POS,
        Field(
            "reasons",
            "array<struct<column_name: string, rule: string, found_length: int>>",
        ),
        Field("record", "string"),
    ),
)

QUARANTINE = Table(
    "quarantine",
    (
        Field("source", "string"),
        Field("file_name", "string"),
        Field("raw_line", "string"),
        Field("reason", "string"),
    ),
)


def loaded_pulls_table(fact_table: Table) -> Table:
    """Define a fact table's log of each load's latest pull per request, including pulls that produced no facts."""
    fields = (*_REQUEST_FIELDS, _LOAD_SEQ, Field("id_tempo", "bigint"))
    return Table(
        f"{fact_table.name}_pull_log",
        fields,
        partition_by="id_tempo",
        bucket_by="id_ibge",
    )


def confirmations_table(dimension: Table) -> Table:
    """Define the log of responses that repeated a dimension row unchanged, recorded by dimension key."""
    fields = (*map(dimension.field, dimension.key), _LOAD_SEQ)
    return Table(
        f"{dimension.name}_confirmations", fields, bucket_by=dimension.bucket_by
    )


def change_history_table(fact_table: Table) -> Table:
    """Define a fact table's merge history per city and period. ``version`` is the store's commit version."""
    count_fields = (
        Field(name, "bigint") for name in ("n_before", "n_added", "n_removed")
    )
    fields = (
        Field("version", "int"),
        Field("id_ibge", "bigint"),
        Field("id_tempo", "bigint"),
        _LOAD_SEQ,
    )
    fields += (
        Field("outcome", "string"),
        *count_fields,
        Field("difference", "decimal(30,2)"),
    )
    return Table(
        f"{fact_table.name}_changes",
        fields,
        partition_by="id_tempo",
        bucket_by="id_ibge",
    )
