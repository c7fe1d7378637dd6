"""Expected results for each query. Queries without reference SQL are checked by brute force or on holdout data."""

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

from starmart.catalog import sql_statements
from starmart.learning.recommendations import PRIOR
from starmart.schema import (
    BRONZE_TYPES,
    FACT_SOURCES,
    LINE_COLUMNS,
    MEASURE_TYPES,
    PARSED_TYPES,
)
from tests.plain_csv import LandedFile, parse_value
from tests.support import assert_same_rows, to_normalized_rows, run_sql

REFERENCE_CHECKS = {}
LOCATION_COLUMNS = ["city", "state", "country"]
SECOND_LOAD_START = datetime(2014, 1, 1, tzinfo=UTC)
SALES = "sum(if(isfinite(sales), sales, 0)::DECIMAL(18, 2))::DOUBLE"


def check_result(name: str, result: pa.Table, snapshot: Path) -> None:
    if name in REFERENCE_CHECKS:
        REFERENCE_CHECKS[name](result, snapshot)
        return
    expected = run_sql(sql_statements()[name], snapshot)
    assert result.column_names == expected.column_names
    assert [dtype.id for dtype in result.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_same_rows(result, expected)


def expectation(check):
    REFERENCE_CHECKS[check.__name__] = check
    return check


def landed_files(snapshot: Path) -> list[LandedFile]:
    return [
        LandedFile(**row)
        for row in pq.read_table(snapshot / "landing_files.parquet").to_pylist()
    ]


def accepted_files(snapshot: Path) -> list[LandedFile]:
    return [file for file in landed_files(snapshot) if file.accepted]


def normalize_generated_batch_ids(
    result: pa.Table, files: list[LandedFile]
) -> list[tuple]:
    """Assert that generated batch IDs map one-to-one to files, then return the rows with file names in their place."""
    rows = result.to_pylist()
    ids_by_file = defaultdict(set)
    files_by_id = defaultdict(set)
    for row in rows:
        ids_by_file[row["file_name"]].add(row["batch_id"])
        files_by_id[row["batch_id"]].add(row["file_name"])
    files_without_id = {
        file.file_name
        for file in files
        if "batch_id" not in file.names and file.records
    }
    for name in files_without_id:
        (batch_id,) = ids_by_file[name]
        assert batch_id is not None and files_by_id[batch_id] == {name}
    normalized = (
        (
            row | {"batch_id": row["file_name"]}
            if row["file_name"] in files_without_id
            else row
        )
        for row in rows
    )
    return [tuple(row.values()) for row in normalized]


@expectation
def read_landing(result, snapshot):
    files = accepted_files(snapshot)
    assert_same_rows(
        result,
        [
            (f.file_name, i, *row.values())
            for f in files
            for i, row in enumerate(f.texts(), 1)
        ],
    )


@expectation
def ingest_bronze(result, snapshot):
    files = accepted_files(snapshot)
    expected = [
        (*line.values(), file.file_name) for file in files for line in file.lines()
    ]
    assert_same_rows(normalize_generated_batch_ids(result, files), expected)


@expectation
def stream_ingest_bronze(result, snapshot):
    ingest_bronze(result, snapshot)


@expectation
def stamp_batch(result, snapshot):
    files = accepted_files(snapshot)
    batches = Counter(
        (f.file_name, line["batch_id"], line["arrival_time"])
        for f in files
        for line in f.lines()
    )
    assert_same_rows(
        normalize_generated_batch_ids(result, files),
        [(*batch, n) for batch, n in batches.items()],
    )


@expectation
def ingest_new_files(result, snapshot):
    def get_load_no(file):
        return 1 if file.modified_at < SECOND_LOAD_START else 2

    files = sorted(
        accepted_files(snapshot), key=lambda file: (get_load_no(file), file.file_name)
    )
    expected = [
        (f.file_name, get_load_no(f), i, f.modified_at, len(f.records))
        for i, f in enumerate(files, 1)
    ]
    assert_same_rows(result, expected)


@expectation
def landing_header_check(result, snapshot):
    expected = [
        (
            f.file_name,
            len(f.names),
            ",".join(f.missing),
            f.has_repeats,
            tuple(f.names[:22]) == LINE_COLUMNS,
            f.accepted,
        )
        for f in landed_files(snapshot)
    ]
    assert_same_rows(result, expected)


@expectation
def landing_layouts(result, snapshot):
    arrivals = defaultdict(list)
    for file in landed_files(snapshot):
        ignored_columns = [
            name for name in dict.fromkeys(file.names) if name not in BRONZE_TYPES
        ]
        arrivals[",".join(file.names), file.accepted, ",".join(ignored_columns)].append(
            file.modified_at
        )
    assert_same_rows(
        result,
        [
            (*layout, len(times), min(times), max(times))
            for layout, times in arrivals.items()
        ],
    )


@expectation
def landing_quarantine(result, snapshot):
    errors = []
    for file in accepted_files(snapshot):
        for record_no, record in enumerate(file.records, 1):
            if len(record) != len(file.names):
                errors.append((file.file_name, record_no, "field_count", None))
                continue
            for name, text in zip(file.names, record):
                if (
                    name in PARSED_TYPES
                    and text
                    and parse_value(text, PARSED_TYPES[name]) is None
                ):
                    errors.append((file.file_name, record_no, name, text))
    assert_same_rows(result, errors)


@expectation
def extract_to_landing(result, snapshot):
    def clean_value(name, text):
        if name not in MEASURE_TYPES:
            return text or None
        return (
            0
            if parse_value(text, "double") is None
            else parse_value(text, MEASURE_TYPES[name])
        )

    extract = pq.read_table(snapshot / "source_extract.parquet").to_pylist()
    expected = [
        (
            *(clean_value(name, row[name]) for name in LINE_COLUMNS),
            "2016-06-01 00:00:00",
        )
        for row in extract
    ]
    assert_same_rows(result.drop_columns("file_name"), expected)
    assert all(
        row_count <= 200
        for row_count in Counter(result["file_name"].to_pylist()).values()
    )


def expected_star_row_counts(files: list[LandedFile]) -> list[tuple[str, int]]:
    lines = [line for file in files for line in file.texts()]
    keys = {
        "CUSTOMER": ["customer_id"],
        "PRODUCT": ["product_id"],
        "ORDER": ["order_id"],
        "LOCATION": LOCATION_COLUMNS,
    }
    dim_counts = [
        (f"DIM_{name}", len({tuple(map(line.get, key)) for line in lines}))
        for name, key in keys.items()
    ]
    return [*dim_counts, ("DIM_DATE", 1826), ("FACT_SALES", len(lines))]


@expectation
def run_etl(result, snapshot):
    assert_same_rows(result, expected_star_row_counts(accepted_files(snapshot)))


@expectation
def run_incremental_etl(result, snapshot):
    def to_fact_row(file, line):
        day = line["order_date"]
        line = line | {
            "date_key": day and day.year * 10_000 + day.month * 100 + day.day
        }
        if "batch_id" not in file.names:
            line["batch_id"] = ~(xxhash.xxh64_intdigest(file.file_name, seed=42) >> 1)
        return tuple(line[source] for source, _ in FACT_SOURCES.values())

    assert_same_rows(
        result,
        [
            to_fact_row(file, line)
            for file in accepted_files(snapshot)
            for line in file.lines()
        ],
    )


@expectation
def compact_warehouse_fact(result, snapshot):
    assert_same_rows(
        result.drop_columns("file_name"),
        pq.read_table(snapshot / "warehouse_fact.parquet"),
    )
    assert_compacted(result, 50_000)


def assert_compacted(facts: pa.Table, max_rows: int) -> None:
    by_file = (
        facts.select(["file_name", "date_key"])
        .to_pandas()
        .groupby("file_name")
        .date_key
    )
    assert (by_file.size() <= max_rows).all() and by_file.ngroups <= 2 * math.ceil(
        len(facts) / max_rows
    )
    bounds = [
        bound
        for span in sorted(zip(by_file.min().dropna(), by_file.max().dropna()))
        for bound in span
    ]
    assert bounds == sorted(bounds)


@expectation
def resume_etl(result, snapshot):
    arrivals = defaultdict(list)
    for file in accepted_files(snapshot):
        for line in file.texts():
            arrivals[line["customer_id"]].append(file.modified_at)
    expected = [
        (
            customer,
            date(2014, 1, 1) if min(times) < SECOND_LOAD_START else date(2016, 6, 1),
            len(times),
        )
        for customer, times in arrivals.items()
    ]
    assert_same_rows(result, expected)


@expectation
def dim_location(result, snapshot):
    locations = run_sql(
        "SELECT DISTINCT city, state, country, region FROM bronze_lines", snapshot
    )
    assert_same_rows(result.drop_columns("location_key"), locations)
    assert result["location_key"].null_count == 0
    cardinalities = [
        len(set(to_normalized_rows(result.select(cols))))
        for cols in (
            LOCATION_COLUMNS,
            ["location_key"],
            [*LOCATION_COLUMNS, "location_key"],
        )
    ]
    assert len(set(cardinalities)) == 1


STORED_LOCATIONS_SQL = """SELECT * FROM stored_locations
                   QUALIFY row_number() OVER (PARTITION BY city, state, country ORDER BY region, location_key) = 1"""


def assert_unused_keys(keys: list[int], snapshot: Path) -> None:
    existing_keys = pq.read_table(snapshot / "stored_locations.parquet")[
        "location_key"
    ].to_pylist()
    assert len(set(keys) - {None, *existing_keys}) == len(keys)


@expectation
def merge_dim_location(result, snapshot):
    stored = to_normalized_rows(run_sql(STORED_LOCATIONS_SQL, snapshot))
    known_locations = {row[:3] for row in stored}
    incoming = to_normalized_rows(
        run_sql(
            "SELECT city, state, country, min(region) FROM bronze_lines GROUP BY ALL",
            snapshot,
        )
    )
    inserted = [
        row for row in to_normalized_rows(result) if row[:3] not in known_locations
    ]
    assert_same_rows(
        [row for row in to_normalized_rows(result) if row[:3] in known_locations],
        stored,
    )
    assert_same_rows(
        [row[:4] for row in inserted],
        [row for row in incoming if row[:3] not in known_locations],
    )
    assert_unused_keys([row[4] for row in inserted], snapshot)


@expectation
def repair_location_keys(result, snapshot):
    rekeyed_expr = "row_number() OVER (PARTITION BY location_key ORDER BY city, state, country) > 1"
    expected = run_sql(
        f"SELECT *, {rekeyed_expr} FROM ({STORED_LOCATIONS_SQL})", snapshot
    )
    assert_same_rows(result.drop_columns("location_key"), expected)
    rows = result.to_pylist()
    assert all(
        row["location_key"] == row["old_key"] for row in rows if not row["rekeyed"]
    )
    assert_unused_keys(
        [row["location_key"] for row in rows if row["rekeyed"]], snapshot
    )


@expectation
def approx_dimension_sizes(result, snapshot):
    exact = run_sql(
        """SELECT coalesce(period, 'all'), count(*), count(DISTINCT customer_id), count(DISTINCT product_id),
                  count(DISTINCT order_id), count(DISTINCT [city, state, country])
           FROM (SELECT *, coalesce(strftime(order_date, '%Y-%m'), 'undated') AS period FROM bronze_lines)
           GROUP BY ROLLUP (period)""",
        snapshot,
    )
    for approx_row, exact_row in zip(
        to_normalized_rows(result), to_normalized_rows(exact), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(approx_row[2:], exact_row[2:], strict=True)
        )


@expectation
def approx_order_value_quantiles(result, snapshot):
    orders = f"SELECT market, {SALES} AS total FROM bronze_lines WHERE order_id IS NOT NULL GROUP BY market, order_id"
    exact = run_sql(
        f"SELECT market, list(total ORDER BY total) FROM ({orders}) GROUP BY market",
        snapshot,
    )
    for (market, n, *estimates), (name, values) in zip(
        to_normalized_rows(result), to_normalized_rows(exact), strict=True
    ):
        assert (market, n, estimates) == (name, len(values), sorted(estimates))
        for q, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = max(math.floor((q - 0.005) * n), 1)
            max_rank = min(math.ceil((q + 0.005) * n), n)
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@expectation
def approx_heavy_keys(result, snapshot):
    lines = pq.read_table(
        snapshot / "bronze_lines.parquet", columns=["customer_id", "product_id", "city"]
    )
    counts = Counter(
        (name, value)
        for name in lines.column_names
        for value in lines[name].drop_null().to_pylist()
    )
    estimates = {
        (name, member): estimate
        for name, member, estimate in to_normalized_rows(result)
    }
    assert len(estimates) == result.num_rows
    assert {
        key for key, count in counts.items() if count >= 0.01 * lines.num_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            counts[key] >= 0.005 * lines.num_rows
            and abs(estimate - counts[key]) <= 0.002 * lines.num_rows
        )


@expectation
def loss_line_classifier(result, snapshot):
    labelled = "SELECT order_id, product_id, order_date, profit < 0 AS is_loss FROM bronze_lines WHERE isfinite(profit)"
    train, test = (
        run_sql(f"{labelled} AND order_date {op} '2015-01-01'", snapshot)
        for op in ("<", ">=")
    )
    assert_same_rows(result.drop_columns("loss_probability"), test)
    is_loss = result["is_loss"].to_numpy()
    probs = result["loss_probability"].to_numpy()
    assert ((probs >= 0) & (probs <= 1)).all()
    if is_loss.any() and not is_loss.all():
        ranks = pd.Series(probs).rank()
        assert (ranks[is_loss].mean() - (is_loss.sum() + 1) / 2) / (
            ~is_loss
        ).sum() >= 0.9
        assert (
            np.mean((probs - is_loss) ** 2)
            <= np.mean((train["is_loss"].to_numpy().mean() - is_loss) ** 2) / 2
        )


@expectation
def shipping_cost_estimate(result, snapshot):
    sales_sql = """(SELECT *, coalesce(isfinite(shipping_cost) AND shipping_cost > 0, false) AS known
               FROM bronze_lines WHERE isfinite(sales) AND sales > 0)"""
    expected_sql = f"""SELECT order_id, product_id, if(known, 'test', 'missing'), sales, shipping_cost
                   FROM {sales_sql} WHERE NOT known OR order_date >= '2015-01-01'"""
    assert_same_rows(
        result.drop_columns("estimated_cost"), run_sql(expected_sql, snapshot)
    )
    rows = result.to_pandas()
    assert (np.isfinite(rows.estimated_cost) & (rows.estimated_cost > 0)).all()
    if len(test := rows[rows.row_kind == "test"]):
        rate_sql = f"SELECT sum(shipping_cost) / sum(sales) FROM {sales_sql} WHERE known AND order_date < '2015-01-01'"
        ((flat_rate,),) = to_normalized_rows(run_sql(rate_sql, snapshot))
        estimates = (test.estimated_cost, flat_rate * test.sales)
        model_error, baseline_error = (
            np.sqrt(np.mean(np.log(cost / test.shipping_cost) ** 2))
            for cost in estimates
        )
        assert model_error <= 0.75 * baseline_error


@expectation
def customer_clusters(result, snapshot):
    rfm = run_sql(sql_statements()["customer_rfm"], snapshot).drop_columns(
        ["r_score", "f_score", "m_score"]
    )
    assert_same_rows(result.drop_columns("cluster_no"), rfm)
    if len(rows := result.to_pandas()):
        log_features = np.log1p(
            rows[["recency_days", "order_count", "sales_amount"]].clip(lower=0)
        )
        points = (
            (log_features - log_features.mean()) / log_features.std(ddof=0)
        ).fillna(0)
        centroids = points.groupby(rows.cluster_no).mean()
        assigned_sq_dist = (
            (points.to_numpy() - centroids.loc[rows.cluster_no].to_numpy()) ** 2
        ).sum(axis=1)
        nearest_sq_dist = (
            ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
            .sum(axis=2)
            .min(axis=1)
        )
        assert set(rows.cluster_no) <= set(range(5))
        assert assigned_sq_dist.sum() <= 0.4 * (points.to_numpy() ** 2).sum()
        assert np.mean(assigned_sq_dist <= nearest_sq_dist) >= 0.95


@expectation
def monthly_sales_forecast(result, snapshot):
    monthly_sql = f"""SELECT market, strftime(order_date, '%Y%m')::INT, {SALES} FROM bronze_lines
                 WHERE market IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2"""
    sales = {
        (market, month): amount
        for market, month, amount in to_normalized_rows(run_sql(monthly_sql, snapshot))
    }
    expected = [
        (
            market,
            month,
            sales.get((market, month), 0.0),
            sales.get((market, month - 100), 0.0),
        )
        for market in {market for market, month in sales if 201101 <= month <= 201412}
        for month in range(201501, 201513)
    ]
    assert_same_rows(result.drop_columns("forecast_sales"), expected)
    if len(rows := result.to_pandas()):
        assert (np.isfinite(rows.forecast_sales) & (rows.forecast_sales >= 0)).all()
        errors = (
            rows[["forecast_sales", "prior_year_sales"]]
            .sub(rows.actual_sales, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_sales < errors.prior_year_sales


@expectation
def product_recommendations(result, snapshot):
    purchases = run_sql(
        """SELECT DISTINCT customer_id, product_id,
                  first_value(sub_category) OVER (PARTITION BY product_id ORDER BY product_name, category, sub_category)
           FROM bronze_lines WHERE customer_id IS NOT NULL AND product_id IS NOT NULL""",
        snapshot,
    )
    history = defaultdict(set)
    subcats = {}
    buyer_counts = Counter()
    subcat_counts = Counter()
    recs = defaultdict(list)
    for customer, product, subcat in to_normalized_rows(purchases):
        history[customer].add(product)
        subcats[product] = subcat
        buyer_counts[product] += 1
        subcat_counts[subcat] += 1
    for customer, *recommendation in to_normalized_rows(result):
        recs[customer].append(recommendation)
    assert set(recs) <= set(history)
    for customer, bought in history.items():
        affinity = Counter(subcats[product] for product in bought)
        weights = {
            subcat: affinity[subcat] / n + PRIOR / purchases.num_rows
            for subcat, n in subcat_counts.items()
        }
        scores = {
            p: n / (len(bought) + PRIOR) * weights[subcats[p]]
            for p, n in buyer_counts.items()
            if p not in bought
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :10
        ]
        assert_same_rows(
            recs[customer],
            [(rank, p, scores[p]) for rank, p in enumerate(top_products, 1)],
        )
