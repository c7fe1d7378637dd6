"""Extract the visible text from web pages, preserving their layout."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import text_udf
from starmart.llm.html_layout import render


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column containing the visible text of each row's ``html``.

    Block elements go on separate lines, with blank lines around paragraphs and headings. List items get a bullet or
    number and are indented by depth, table cells are aligned in columns, and preformatted text keeps its whitespace.
    Comments, scripts, styles, the title, templates and collapsed details are dropped, as is anything hidden by the
    ``hidden`` attribute, ``display: none`` or ``visibility: hidden``. Menus and footers are visible, so they are kept.

    Nesting depth is unlimited, but padding is capped: past 128 nested cells, list items and indented or preformatted
    blocks, text is not indented further and cells go on separate lines.

    Each row is rendered independently and in full, so duplicate rows are allowed and no shuffle is needed. Null HTML
    yields null, and a page with no visible content yields an empty string. Malformed or truncated markup is parsed on a
    best-effort basis. Empty input returns no rows. An existing ``text`` is replaced; all other columns pass through.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [html and render(html) for html in html_batch.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", text_udf(render_batch, "string")(F.make_valid_utf8("html"))
    )
