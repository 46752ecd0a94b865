"""Flatten treasury API responses into items, report cells and facts.

Each response is one row with its items in an array. Response-level logic is evaluated within that
row, before the array is exploded, so converting responses to facts needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.arrays import let
from erario.functions.labels import period_key
from erario.functions.numbers import is_nonzero_number, to_amount
from erario.functions.text import mentions, slug, strip
from erario.tables import REPORT_ITEM_FIELDS

HTTP_OK = 200
REQUEST_KEY = ("id_ibge", "ano", "periodo")
PULL_KEY = ("load_seq", *REQUEST_KEY)
FACT_COLUMNS = (
    "load_seq",
    "item_pos",
    "id_ibge",
    "id_tempo",
    "cod_conta",
    "anexo_origem",
    "estagio_orcamentario",
    "valor",
)

# Up to this many stages, an array lookup is cheaper than a substring search on each cell's stage.
_SMALL_STAGE_COUNT = 32


def is_successful() -> Column:
    """Check whether the response has status 200. Items in any other response are unreliable."""
    return F.col("status") == HTTP_OK


def item_count(field: str | None = None) -> Column:
    """Count the items in a response, or 0 if it has no body. Pass ``field`` to avoid reading the other fields."""
    return F.zeroifnull(
        F.array_size(f"body.items.{field}" if field else "body.items")
    ).cast("bigint")


def has_item_field(field: str) -> Column:
    """Check whether any item in a response has a non-null ``field``."""
    return F.array_max(f"body.items.{field}").isNotNull()


def get_latest_pulls(responses: DataFrame) -> DataFrame:
    """Return the highest successful ``load_seq`` for each request."""
    return (
        responses.filter(is_successful())
        .groupBy(*REQUEST_KEY)
        .agg(F.max("load_seq").alias("load_seq"))
    )


def filter_latest_pulls(summaries: DataFrame, responses: DataFrame) -> DataFrame:
    """Filter per-pull ``summaries`` to the latest pulls. Summarising first keeps items out of the shuffle."""
    return summaries.join(get_latest_pulls(responses).select("load_seq"), "load_seq")


def explode_items(
    responses: DataFrame, fields: Sequence[str], keep_all: bool = False
) -> DataFrame:
    """Explode successful responses to one row per item, with the non-body columns, ``item_pos`` and ``fields``.

    Only the named fields are read from disk. With ``keep_all``, a failed or empty response produces
    one row with a null ``item_pos``.
    """
    metadata_cols = [name for name in responses.columns if name != "body"]
    items = F.arrays_zip(*(F.col(f"body.items.{name}").alias(name) for name in fields))
    if keep_all:
        exploded = F.posexplode_outer(F.when(is_successful(), items))
    else:
        responses, exploded = responses.filter(is_successful()), F.posexplode(items)
    return responses.select(*metadata_cols, exploded.alias("item_pos", "item")).select(
        *metadata_cols, "item_pos", "item.*"
    )


def _resolve_source_code(
    has_cod_conta: Column, cod_conta: Column, co_conta: Column
) -> Column:
    return strip(F.when(has_cod_conta, cod_conta).otherwise(co_conta))


@dataclass(frozen=True)
class Selection:
    """Criteria for which report cells to load and how to derive their account keys.

    A cell is selected if its stage contains ``stage``, its label contains one of ``keywords`` and
    none of ``excluded`` and, when ``annex`` is given, its annex matches exactly. The resulting fact
    is labelled with the education annex, or with the cell's own if ``annex`` or ``keep_annex`` is set.
    """

    stage: str
    keywords: tuple[str, ...]
    excluded: tuple[str, ...] = ()
    annex: str | None = None
    keep_annex: bool = False
    fold_accents: bool = False

    def selects(self, cell: Column, matching_stages: Column | None = None) -> Column:
        """Check whether an item struct is selected. ``matching_stages`` may be precomputed for its report."""
        is_selected = mentions(cell["coluna"], self.stage)
        if matching_stages is not None:
            in_matching_stages = F.array_contains(
                matching_stages, cell["coluna"]
            ).eqNullSafe(True)
            is_selected = F.when(
                F.size(matching_stages) <= _SMALL_STAGE_COUNT, in_matching_stages
            ).otherwise(is_selected)
        is_selected &= mentions(cell["conta"], *self.keywords)
        if self.excluded:
            is_selected &= ~mentions(cell["conta"], *self.excluded)
        return (
            is_selected
            if self.annex is None
            else cell["anexo"].eqNullSafe(self.annex) & is_selected
        )


EDUCATION_EXPENSES = Selection(budget.LIQUIDATED, budget.EDUCATION_KEYWORDS)
FUNDING_REVENUE = Selection(budget.REALISED_REVENUE, budget.REVENUE_KEYWORDS)
OTHER_EXPENSES = Selection(
    budget.LIQUIDATED,
    budget.HEALTH_KEYWORDS + budget.ASSISTANCE_KEYWORDS + budget.PAYROLL_KEYWORDS,
    excluded=budget.EDUCATION_KEYWORDS,
    keep_annex=True,
)


def _select_items(selection: Selection) -> Column:
    """Return the array of a response's items to load, each with its ``item_pos``.

    Responses without account codes are skipped. A response's selected total lines are kept only when
    none of its detail lines is selected.
    """

    def prefer_details(response: Column) -> Column:
        def is_detail(item: Column) -> Column:
            return ~budget.is_total_line(
                _resolve_source_code(
                    response["sends_cod_conta"], item["cod_conta"], item["co_conta"]
                )
            )

        selected = response["selected"]
        return let(
            F.filter(selected, is_detail),
            lambda details: F.when(F.size(details) > 0, details).otherwise(selected),
        )

    def has_field(field: str) -> Column:
        # Unlike ``has_item_field``, this short-circuits on the first value, but it reads whole item structs.
        return F.exists("body.items", lambda item: item[field].isNotNull())

    def filter_items(matching_stages: Column) -> Column:
        def index_if_selected(item: Column, index: Column) -> Column:
            return F.when(
                selection.selects(item, matching_stages),
                item.withField("item_pos", index),
            )

        items = F.when(
            has_field("cod_conta") | has_field("co_conta"), F.col("body.items")
        ).otherwise(F.array())
        return F.filter(
            F.transform(items, index_if_selected), lambda item: item.isNotNull()
        )

    # A stage is a report column header shared by many cells, so match each distinct stage only once.
    matching_stages = F.filter(
        F.array_distinct("body.items.coluna"),
        lambda stage: mentions(stage, selection.stage),
    )
    selected = let(matching_stages, filter_items)
    return let(
        F.struct(
            selected.alias("selected"), has_field("cod_conta").alias("sends_cod_conta")
        ),
        prefer_details,
    )


def explode_report_cells(
    responses: DataFrame, *, keep_all: bool = False, **selections: Selection
) -> DataFrame:
    """Explode responses to one row per report cell, as in ``explode_items``, adding the trimmed ``source_code``.

    The API returns the code as ``cod_conta`` or ``co_conta``. The field is chosen per response, not
    per cell, and ``sends_cod_conta`` and ``sends_co_conta`` record which ones the response populated.

    Each additional keyword argument adds a boolean column of that name, indicating whether that
    selection would load the cell.
    """
    with_code_flags = responses.withColumns(
        {
            "sends_cod_conta": has_item_field("cod_conta"),
            "sends_co_conta": has_item_field("co_conta"),
        }
    )
    selected_positions = {
        name: _select_items(selection)["item_pos"]
        for name, selection in selections.items()
    }
    cells = explode_items(
        with_code_flags.withColumns(selected_positions), REPORT_ITEM_FIELDS, keep_all
    )
    source_code = _resolve_source_code(
        F.col("sends_cod_conta"), F.col("cod_conta"), F.col("co_conta")
    )
    selection_flags = {
        name: F.array_contains(name, F.col("item_pos")).eqNullSafe(True)
        for name in selections
    }
    return cells.withColumns({"source_code": source_code, **selection_flags}).drop(
        "cod_conta", "co_conta"
    )


def _build_cell_fields(item: Column, selection: Selection) -> list[Column]:
    label = strip(item["conta"])
    amount = item["valor"]
    annex = (
        strip(item["anexo"])
        if selection.keep_annex
        else F.lit(selection.annex or budget.EDUCATION_ANNEX)
    )
    return [
        item["item_pos"].alias("item_pos"),
        slug(label, selection.fold_accents).alias("cod_conta"),
        label.alias("nome_conta"),
        annex.alias("anexo_origem"),
        strip(item["coluna"]).alias("estagio_orcamentario"),
        is_nonzero_number(amount).alias("has_amount"),
        to_amount(amount).alias("valor"),
    ]


def _pull_columns() -> list[Column | str]:
    return [*PULL_KEY, period_key(F.col("ano"), F.col("periodo")).alias("id_tempo")]


def extract_selected_cells(
    responses: DataFrame, selection: Selection = EDUCATION_EXPENSES
) -> DataFrame:
    """Return the selected cells with the columns of the fact, account and period tables.

    Amounts are not filtered yet: a zero-valued cell still defines an account and still takes precedence
    over total lines. ``has_amount`` indicates whether the cell holds a non-zero number. ``valor`` is that
    number rounded to cents, so 0.004 becomes 0.00, or null on overflow.
    """
    items = responses.filter(is_successful()).select(
        *PULL_KEY, F.explode(_select_items(selection)).alias("item")
    )
    return items.select(*_pull_columns(), *_build_cell_fields(F.col("item"), selection))


def kept_cell_array(selection: Selection = EDUCATION_EXPENSES) -> Column:
    """Return a successful response's selected cells (see ``extract_selected_cells``) as an array column."""
    return F.transform(
        _select_items(selection),
        lambda item: F.struct(*_build_cell_fields(item, selection)),
    )


def build_selected_reports(responses: DataFrame, *selections: Selection) -> DataFrame:
    """Return one row per successful pull, including empty ones, with its selected ``cells`` in item order."""
    cells = F.sort_array(F.concat(*map(kept_cell_array, selections)))
    return responses.filter(is_successful()).select(
        *_pull_columns(), cells.alias("cells")
    )


def explode_selected_cells(reports: DataFrame) -> DataFrame:
    """Explode the output of ``build_selected_reports`` to the schema of ``extract_selected_cells``."""
    return reports.select(
        *PULL_KEY, "id_tempo", F.explode("cells").alias("cell")
    ).select(*PULL_KEY, "id_tempo", "cell.*")


def cells_to_facts(cells: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert selected cells with a non-zero amount, including negative ones, to facts with any ``extra_cols``."""
    return cells.filter("has_amount").select(*FACT_COLUMNS, *extra_cols)
