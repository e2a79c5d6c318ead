"""Generate a small synthetic dataset of edge cases: ties, missing data and boundary values."""

import json
import math
import random
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START_TIME = datetime(2023, 1, 31, 12)
END_TIME = datetime(2024, 8, 31, 12)
TICK = timedelta(microseconds=1)


def write_edge_case_tables(folder, template_dir):
    """Write the edge-case tables, reusing the schemas and saved models in ``template_dir``."""
    rng = random.Random(7)
    for name, rows in {
        "order_lines": _generate_order_lines(rng),
        "model_outputs": _generate_model_outputs(rng),
        "model_inputs": _generate_model_inputs(rng),
        "order_api_pages": _generate_api_pages(rng),
    }.items():
        write_table(folder, name, list(rows), template_dir)
    for name in ("model_terms", "model_trees", "campaign_playbook"):
        shutil.copyfile(
            Path(template_dir) / f"{name}.parquet", Path(folder) / f"{name}.parquet"
        )


def write_table(folder, name, rows, template_dir, part=None):
    """Write a list of dicts as a Parquet table, or as an additional part file if ``part`` is given."""
    path = Path(folder) / f"{name}.parquet"
    if part is not None:
        path.mkdir(parents=True, exist_ok=True)
        path /= f"part-{part}.parquet"
    pq.write_table(
        pa.Table.from_pylist(
            rows, pq.read_schema(Path(template_dir) / f"{name}.parquet")
        ),
        path,
    )


def _generate_order_lines(rng):
    customer_ids = [None, 0, -5, 2**62, *[7] * 30, *range(100, 160)]
    boundaries = [
        END_TIME - timedelta(days=days)
        for days in (29, 59, 89, 90, 119, 179, 180, 269, 270, 359, 449)
    ]
    month_ends = [
        datetime(2024, month, 1, 12) - timedelta(days=days)
        for month in range(1, 9)
        for days in (1, 92)
    ]
    for _ in range(400):
        timestamp = rng.choice(
            [
                *boundaries,
                *month_ends,
                START_TIME + timedelta(days=rng.randrange(1, 500)),
            ]
        )
        yield {
            "invoice_no": rng.choice(["1", "R2", None]),
            "description": rng.choice([" Tray ", "茶碗", None]),
            "quantity": rng.choice([1.0, 1.0, 2.0, 3.0, 0.5, -1.0, math.nan, None]),
            "unit_price": rng.choice([1.1, 3.3, 2.2, 19.99, 0.0, -4.0, math.nan, None]),
            "invoice_date": rng.choice(
                [timestamp - TICK, timestamp, timestamp, timestamp + TICK] * 5 + [None]
            ),
            "customer_id": rng.choice(customer_ids),
            "received_at": timestamp + timedelta(days=rng.choice([0, 0, 40, 400])),
        }
    # The third timestamp falls in the daylight saving time gap in America/New_York.
    for customer_id, timestamp in enumerate(
        [START_TIME, END_TIME, datetime(2024, 3, 10, 2, 30)], start=160
    ):
        yield {
            "customer_id": customer_id,
            "invoice_date": timestamp,
            "received_at": timestamp,
            "quantity": 1.0,
            "unit_price": 5.0,
        }
    after_end = END_TIME + timedelta(days=3)
    yield {
        "customer_id": 7,
        "invoice_date": after_end,
        "received_at": after_end,
        "quantity": -1.0,
        "unit_price": 5.0,
    }


def _generate_model_outputs(rng):
    invalid_values = [math.nan, math.inf, -math.inf, None]
    output_factories = {
        "tied": lambda: {
            "probability": rng.choice(
                [0.0, 0.1, 0.3, 0.5, 0.5, 0.7, 1.0, 0.00015, 0.00025, *invalid_values]
            )
        },
        "smooth": lambda: {"probability": rng.random(), "margin": rng.gauss(0, 1)},
        "Smooth": lambda: {"probability": 0.4},
        "it's `ödd`": lambda: {
            "margin": rng.choice([-2.0, 0.0, 1.0, 3.0, *invalid_values]),
            "predicted": 1,
        },
        "flat": lambda: {"margin": 2.0},
        "no churners": lambda: {"probability": rng.random(), "churned": 0},
        "only churners": lambda: {"probability": rng.random(), "churned": 1},
    }
    for name, make_output in output_factories.items():
        for customer_id in [0, 7, 2**62, *range(110, 175)]:
            base_fields = {
                "fold": rng.choice([0, 1, 2, 3, 4, None]),
                "churned": rng.choice([0, 0, 0, 1, 1, 2, None]),
            }
            yield {
                "customer_id": customer_id,
                "model_name": name,
                **base_fields,
                **make_output(),
            }
    yield {
        "customer_id": 999,
        "model_name": "lone",
        "probability": 0.2,
        "churned": 1,
        "fold": 0,
    }


def _generate_model_inputs(rng):
    for customer_id in range(60):
        features = {
            f"f{index}": rng.choice([rng.gauss(index, 2)] * 6 + [math.nan, None])
            for index in range(5)
        }
        yield {
            "customer_id": customer_id,
            **features,
            "f5": 0.1,
            "churned": rng.choice([0, 0, 0, 1, 1, 3, None]),
        }


def _generate_api_pages(rng):
    customer_ids = [5, 5.0, " 6 ", 2**62, 5.5, "guest", None]
    timestamps = [
        "2024-03-10T02:30:00Z",
        "2024-11-03 01:30:00.25-05:30",
        "2024-01-01T00:00:00+02:00",
        "2023-02-29 00:00:00",
    ]

    def make_order():
        id_fields = {
            "customer": {"id": rng.choice(customer_ids)},
            "customer.id": rng.choice(customer_ids),
            "customer_id": 9,
        }
        date_fields = {
            "created_at": rng.choice([*timestamps, "pending", None]),
            "order_date": timestamps[0],
        }
        amount_fields = {
            "total": rng.choice([2.5, "1.5e1", -1, "n/a", None]),
            "amount": 7,
        }
        return {
            key: value
            for key, value in (id_fields | date_fields | amount_fields).items()
            if rng.random() < 0.8
        }

    for pull_id in range(40):
        for page_no in rng.sample(range(-1, 7), 7):
            orders = [make_order() for _ in range(rng.choice([3] * 8 + [0, 2, 4]))]
            body = json.dumps(rng.choice([orders, {"data": orders}]))
            row = {
                "pull_id": pull_id,
                "page_no": page_no,
                "page_limit": 3,
                "http_status": rng.choice([200] * 20 + [400, None]),
                "response_body": rng.choice([body] * 20 + [body[:-1], "{}", None]),
            }
            yield from [row] * rng.choice([1, 1, 2])
