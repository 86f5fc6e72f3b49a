"""Helpers for building synthetic July 2011 sales and writing them as CSV input files."""

import csv
import datetime
import os
import time
from collections.abc import Iterable, Sequence
from pathlib import Path

SALE_HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerId,Country,FileDate"


def july_date(day: int) -> datetime.date:
    """Return the date for the given day of July 2011."""
    return datetime.date(2011, 7, day)


def make_sale(
    customer_id: int | None,
    day: int | None,
    cost: float | None,
    hour: int = 0,
    delivered: int | None = None,
) -> tuple:
    """Build a retail line with quantity 1. The file date is the sale date unless `delivered` is given."""
    invoice_time = None if day is None else datetime.datetime(2011, 7, day, hour)
    price = None if cost is None else float(cost)
    return (
        1,
        "A-1",
        "mug, red",
        1,
        invoice_time,
        price,
        customer_id,
        "Hubland",
        july_date(delivered or day),
    )


def deliver(landing_dir: Path, header: Sequence[str], rows: Iterable[tuple]) -> Path:
    """Atomically add a CSV file to the directory, with a later modification time than all previous files."""
    landing_dir.mkdir(exist_ok=True)
    file_index = len(list(landing_dir.glob("*.csv")))
    temp_path = landing_dir / f".{file_index}"
    with temp_path.open("w", newline="") as file:
        csv.writer(file).writerows([header, *rows])
    os.utime(temp_path, (time.time() + file_index,) * 2)
    return temp_path.rename(landing_dir / f"{file_index}.csv")


def write_sales(landing_dir: Path, sales: Iterable[tuple]) -> Path:
    """Write the sales to a new CSV file in the landing directory."""
    return deliver(landing_dir, SALE_HEADER.split(","), sales)
