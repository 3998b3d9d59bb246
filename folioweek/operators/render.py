"""Rendering of the five report sections into cells, HTML tables and a report body.

Rendering is the last step. Each portfolio-week's distinct holdings are gathered once, as display
text in return order, and every section is built from that array: the holdings are read and shuffled once, whatever is shown.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from folioweek.config import DEFAULT_BENCHMARKS, REPORT_SUBJECT, as_date
from folioweek.functions import (
    dividend_yield_pct,
    format_brl,
    format_pct,
    html_escape,
    iso_date,
    return_colour,
)
from folioweek.operators.reports import weighted_return, with_comparison

K = ("portfolio_id", "week_start")

# Section id, title and header cells of each report section, in report order.
SECTIONS = (
    ("dividends", "Dividendos", ("Código de Negociação", "Tipo", "Dividendo", "DY")),
    ("summary", "Resumo Carteira X Indices", ("Ativo", "Retorno")),
    ("top", "Maiores altas da semana", ("Código de Negociação", "Tipo", "Retorno")),
    ("bottom", "Maiores baixas da semana", ("Código de Negociação", "Tipo", "Retorno")),
    ("holdings", "Retornos Carteira", ("Código de Negociação", "Tipo", "Preço", "Retorno")),
)


def _cell(text: Column, colour: Column | None = None) -> Column:
    return F.struct(text.alias("text"), (colour if colour is not None else F.lit(None).cast("string")).alias("colour"))


def report_contents(
    groups: DataFrame, index_returns: DataFrame, benchmarks=DEFAULT_BENCHMARKS, require_all_benchmarks: bool = False
) -> DataFrame:
    """What each portfolio-week's report shows, from ``holding_groups``.

    ``holdings`` has the display text of every distinct holding in return order, ``comparison`` the
    portfolio's own return and the benchmarks', best first.
    """
    holding = F.struct(
        (-F.col("return_pct")).alias("order"),
        "ticker",
        "asset_type",
        format_pct("return_pct").alias("return"),
        return_colour("return_pct").alias("colour"),
        format_brl("close", 2).alias("price"),
        F.when(F.col("dividend") > 0, format_brl("dividend", 8)).alias("dividend"),
        format_pct(dividend_yield_pct()).alias("dividend_yield"),
    )
    reports = groups.groupBy(*K).agg(
        weighted_return().alias("return_pct"), F.sort_array(F.collect_list(holding)).alias("holdings")
    )
    compared = with_comparison(reports, index_returns, benchmarks, require_all_benchmarks)
    return compared.select(*K, "holdings", "comparison")


def _section_cells(movers: int = 3) -> dict:
    """Per section, its rows in order as arrays of cells, from the columns of ``report_contents``."""
    holdings = F.col("holdings")

    def holding(*amounts: str):
        return lambda h: F.array(_cell(h["ticker"]), _cell(h["asset_type"]), *(_cell(h[a]) for a in amounts))

    def returned(*amounts: str):
        return lambda h: F.array(
            _cell(h["ticker"]), _cell(h["asset_type"]), *(_cell(h[a]) for a in amounts), _cell(h["return"], h["colour"])
        )

    return {
        "dividends": F.transform(
            F.filter(holdings, lambda h: h["dividend"].isNotNull()), holding("dividend", "dividend_yield")
        ),
        "summary": F.transform(
            "comparison", lambda r: F.array(_cell(r["label"]), _cell(format_pct(r["return_pct"]), return_colour(r["return_pct"])))
        ),
        "top": F.transform(F.slice(holdings, 1, movers), returned()),
        "bottom": F.transform(F.slice(F.reverse(holdings), 1, movers), returned()),
        "holdings": F.transform(holdings, returned("price")),
    }


def section_rows(contents: DataFrame) -> DataFrame:
    """All section rows as (K, section, rank, cells), cells an ordered array of (text, colour)."""
    sections = F.array(*(F.struct(F.lit(n).alias("section"), c.alias("rows")) for n, c in _section_cells().items()))
    return (
        contents.select(*K, F.inline(sections))
        .select(*K, "section", F.posexplode("rows").alias("at", "cells"))
        .select(*K, "section", (F.col("at") + 1).alias("rank"), "cells")
    )


def rendered_cells(rows: DataFrame) -> DataFrame:
    """One row per displayed cell: text as shown (unescaped) and colour of return cells."""
    return rows.select(*K, "section", "rank", F.posexplode("cells").alias("pos", "c")).select(
        *K,
        "section",
        "rank",
        (F.col("pos") + 1).cast("int").alias("cell"),
        F.col("c.text").alias("text"),
        F.col("c.colour").alias("colour"),
    )


def html_row(cells: Column) -> Column:
    """One ``<tr>`` from an array of (text, colour) cells; colour styles the cell, text is escaped."""
    tds = F.transform(
        cells,
        lambda c: F.concat(
            F.when(c["colour"].isNull(), F.lit("<td>")).otherwise(
                F.concat(F.lit('<td style="color: '), c["colour"], F.lit(';">'))
            ),
            html_escape(c["text"]),
            F.lit("</td>"),
        ),
    )
    return F.concat(F.lit("<tr>"), F.array_join(tds, ""), F.lit("</tr>"))


def _escape_text(s: str) -> str:
    return s.replace("&", "&amp;").replace("<", "&lt;").replace(">", "&gt;")


def concat_rows(pieces: Column) -> Column:
    """An array of HTML pieces one under another, in its order."""
    return F.array_join(pieces, "\n")


def html_table(title: str, headers, rows: Column) -> Column:
    """A titled table of an array of ``rows`` (arrays of cells); without rows, its header remains."""
    ths = "".join(f"<th>{_escape_text(h)}</th>" for h in headers)
    opening = f"<h2>{_escape_text(title)}</h2>\n<table>\n<thead><tr>{ths}</tr></thead>\n<tbody>"
    return concat_rows(F.concat(F.array(F.lit(opening)), F.transform(rows, html_row), F.array(F.lit("</tbody>\n</table>"))))


def _section_tables() -> list:
    cells = _section_cells()
    return [html_table(title, headers, cells[name]) for name, title, headers in SECTIONS]


def report_sections_html(contents: DataFrame) -> DataFrame:
    """One HTML table per portfolio-week and section: title, header cells, then rows in rank order."""
    tables = zip(SECTIONS, _section_tables(), strict=True)
    sections = F.array(
        *(
            F.struct(F.lit(name).alias("section"), F.lit(i).alias("position"), table.alias("html"))
            for i, ((name, _, _), table) in enumerate(tables, 1)
        )
    )
    return contents.select(*K, F.inline(sections))


def report_dates(start, end) -> Column:
    """First and last reported date joined by ' a ', clipped to the week of each key."""
    s, e = as_date(start), as_date(end)
    first = F.greatest(F.col("week_start"), F.lit(s))
    last = F.least(F.date_add(F.col("week_start"), 4), F.lit(e))
    return F.concat(iso_date(first), F.lit(" a "), iso_date(last))


def report_heading(start, end) -> Column:
    """The reported dates as the report's ``<h1>``."""
    return F.concat(F.lit("<h1>"), report_dates(start, end), F.lit("</h1>"))


def report_html(start, end, style: str = "") -> Column:
    """A whole report from the columns of ``report_contents``: heading, then the five sections in order."""
    style_tag = f"<style>\n{style}\n</style>\n" if style else ""
    head = (
        '<!DOCTYPE html>\n<html lang="pt-BR">\n<head>\n<meta charset="utf-8">\n'
        f"<title>{REPORT_SUBJECT}</title>\n{style_tag}</head>\n<body>\n"
    )
    content = concat_rows(F.array(report_heading(start, end), *_section_tables()))
    return F.concat(F.lit(head), content, F.lit("\n</body>\n</html>\n"))


def weekly_report_body(contents: DataFrame, start, end, style: str = "") -> DataFrame:
    """The HTML report of each portfolio-week."""
    return contents.select(*K, report_html(start, end, style).alias("body"))
