"""Test parsing of nested, unclosed and malformed HTML tables against a tree parser. All pages are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from fixledger.sources.html_tables import html_records, html_tables
from fixledger.sources.nested_tables import html_cells
from tests.brute_force import TableTree
from tests.support import assert_same_rows, collect_rows, table

NESTED_TABLE_HTML = (
    "<table><tr><th>Host<th>Ports<tr><td>a<td>open: <table><tr><td>80<td>443</table> now<tr><td>b<td>22"
    "<tr><td>c</td></tr></table>"
)
HTML_PARTS = [
    *(
        "<table>",
        "<TABLE id='a>b'>",
        "</table>",
        "</table >",
        "</table>",
        "<tbody>",
        "</thead>",
        "<caption>",
    ),
    *(
        "<tr>",
        "<TR\nclass=x>",
        "</tr>",
        "<td>",
        "<td>",
        "<td colspan=2>",
        "</td>",
        "<th>",
        "</TH>",
        "<track>",
    ),
    *(
        '<a title="<table><td>">',
        "</a>",
        "<!-- </table><td> -->",
        "<script>'<table>'</script>",
    ),
    *("one", "two &amp; three ", " ", "&minus;5 ", "1 < 2"),
]


def make_pages_df(spark, pages):
    return table(spark, "id int, html string", enumerate(pages))


@pytest.fixture(scope="module")
def garbled() -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(HTML_PARTS, k=rng.randrange(60))) for _ in range(1500)]


def test_nested_tables_reference_parent_cell(spark):
    assert collect_rows(
        html_cells(make_pages_df(spark, [NESTED_TABLE_HTML, None]), ["id"])
        .drop("id")
        .filter("row_no = 2 OR table_no = 2")
    ) == [
        (1, 2, 1, False, None, None, None, "a"),
        (1, 2, 2, False, None, None, None, "open: 80 443 now"),
        (2, 1, 1, False, 1, 2, 2, "80"),
        (2, 1, 2, False, 1, 2, 2, "443"),
    ]


def test_nested_table_does_not_truncate_outer_table(spark):
    outer_df = html_tables(make_pages_df(spark, [NESTED_TABLE_HTML]), ["id"]).filter(
        "header = 'Ports'"
    )
    assert collect_rows(outer_df, "row_no", "cell_text") == [
        (1, "open: 80 443 now"),
        (2, "22"),
        (3, None),
    ]
    inner_df = html_tables(make_pages_df(spark, [NESTED_TABLE_HTML]), ["id"], index=1)
    assert collect_rows(inner_df, "header", "cell_text") == [
        ("P0", "80"),
        ("P1", "443"),
    ]


def test_html_cells_match_tree_parser(spark, garbled):
    pages = [*garbled, "<table><td>deep" * 300]
    expected = [
        (page_id, *cell)
        for page_id, page in enumerate(pages)
        for cell in TableTree(page).cells()
    ]
    assert_same_rows(
        collect_rows(html_cells(make_pages_df(spark, pages), ["id"])), expected
    )


def test_partition_size_is_bounded_for_highly_compressed_pages(spark, tmp_path):
    page_count = 100 * spark.sparkContext.defaultParallelism
    page_bytes = 60_000
    folder = str(tmp_path / "pages")
    spark.range(page_count).selectExpr(
        "id", f"'<table><td>' || repeat('x', {page_bytes}) AS html"
    ).write.parquet(folder)
    partition_counts_df = (
        html_cells(spark.read.parquet(folder), ["id"])
        .groupBy(spark_partition_id())
        .count()
    )
    _, row_counts = zip(*partition_counts_df.collect())
    assert sum(row_counts) == page_count and max(row_counts) * page_bytes < 4 << 20


@pytest.mark.parametrize("index", [0, 1])
def test_html_records_match_tree_parser(spark, garbled, index):
    # Add text to every td so that any row containing one counts as a data row.
    pages = [
        page.replace("<td>", "<td>x").replace("colspan=2>", "colspan=2>x")
        for page in garbled
    ]
    expected = []
    for page_id, page in enumerate(pages):
        cells = [cell for cell in TableTree(page).cells() if cell[0] == index + 1]
        for row_no, row in enumerate(
            sorted({cell[1] for cell in cells if not cell[3]}), 1
        ):
            expected.append(
                (
                    page_id,
                    row_no,
                    *[*(cell[-1] for cell in cells if cell[1] == row), None, None][:3],
                )
            )
    assert_same_rows(
        collect_rows(
            html_records(
                make_pages_df(spark, pages), ["id"], ["a", "b", "c"], index=index
            )
        ),
        expected,
    )
