"""Business rules written in plain Python, for the operators in ``custom``, ``scans`` and ``folds``."""

import datetime
import math
import sys
from collections.abc import Sequence
from itertools import accumulate, combinations_with_replacement
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

REFUND_SCHEMA = "invoice_no bigint, stock_code string, customer_id bigint, returned_units bigint, refund double"
STREAK_SCHEMA = "active_days int, longest_streak int, streak_start date"
VISIT_SCHEMA = "visit_start timestamp_ntz, visit_end timestamp_ntz, line_count bigint, total_cost double"
CREDIT_SCHEMA = "line_position bigint, credit_left double, amount_due double"
CORRELATION_SCHEMA = (
    "score_a string, score_b string, n bigint, mean_a double, mean_b double, covariance double, "
    "correlation double"
)

# Session timeout: a longer gap between a customer's consecutive lines starts a new visit.
VISIT_GAP = np.timedelta64(30, "m")


def initials(name: str) -> str:
    """Concatenate the first character of each space-separated part of a name."""
    return "".join(part[:1] for part in name.split(" "))


def to_refunds(returned_lines: pa.RecordBatch) -> dict[str, pa.Array]:
    """Convert returned lines to ``REFUND_SCHEMA`` records. A null, NaN or infinite price gives a null refund."""
    units = pc.abs(returned_lines["quantity"].cast(pa.int64()))
    price = returned_lines["unit_price"]
    return {
        "invoice_no": returned_lines["invoice_no"],
        "stock_code": returned_lines["stock_code"],
        "customer_id": returned_lines["customer_id"],
        "returned_units": units,
        "refund": pc.if_else(pc.is_finite(price), pc.multiply(units, price), None),
    }


def longest_streak(days: list[datetime.date]) -> tuple[int, int, datetime.date | None]:
    """Find the longest run of consecutive days and return it as a ``STREAK_SCHEMA`` record.

    ``days`` must be distinct and sorted in ascending order. Ties are broken by earliest start.
    """
    best_length = 0
    best_start = None
    run_start_idx = 0
    for idx, day in enumerate(days):
        if (day - days[run_start_idx]).days != idx - run_start_idx:
            run_start_idx = idx
        if idx - run_start_idx + 1 > best_length:
            best_length = idx - run_start_idx + 1
            best_start = days[run_start_idx]
    return len(days), best_length, best_start


def lines_to_visits(lines: pa.RecordBatch) -> dict[str, pa.Array]:
    """Sessionize a batch of one customer's dated lines into ``VISIT_SCHEMA`` records."""
    timestamps = lines["invoice_date"]
    prices = lines["unit_price"]
    costs = pc.if_else(
        pc.is_finite(prices), pc.multiply(prices, lines["quantity"]), None
    )
    return _merge_visit_intervals(
        timestamps, timestamps, np.ones(len(lines), np.int64), costs
    )


def merge_visits(visits: pa.RecordBatch) -> dict[str, pa.Array]:
    """Merge one customer's partial visits, computed from separate batches, into complete visits."""
    counts = visits["line_count"].to_numpy()
    return _merge_visit_intervals(
        visits["visit_start"], visits["visit_end"], counts, visits["total_cost"]
    )


def _merge_visit_intervals(
    starts: pa.Array, ends: pa.Array, counts: np.ndarray, costs: pa.Array
) -> dict:
    sort_indices = np.argsort(starts.to_numpy(), kind="stable")
    starts = starts.to_numpy()[sort_indices]
    latest_ends = np.maximum.accumulate(ends.to_numpy()[sort_indices])
    visit_offsets = np.flatnonzero(
        np.append(True, starts[1:] - latest_ends[:-1] > VISIT_GAP)
    )
    is_missing = costs.is_null().to_numpy(zero_copy_only=False)[sort_indices]
    with np.errstate(all="ignore"):
        totals = np.add.reduceat(
            np.where(is_missing, 0, costs.to_numpy(zero_copy_only=False)[sort_indices]),
            visit_offsets,
        )
    return {
        "visit_start": starts[visit_offsets],
        "visit_end": np.maximum.reduceat(latest_ends, visit_offsets),
        "line_count": np.add.reduceat(counts[sort_indices], visit_offsets),
        "total_cost": pa.array(
            totals, mask=np.logical_and.reduceat(is_missing, visit_offsets)
        ),
    }


class CreditAccount(NamedTuple):
    """A customer's running state: the number of lines processed and the store credit balance."""

    lines: int = 0
    credit: float = 0.0


class CreditUpdate(NamedTuple):
    """The effect of consecutive lines on a credit balance: subtract ``net_cost``, floored at ``least_credit``."""

    lines: int
    net_cost: float
    least_credit: float


def settle_lines(
    account: CreditAccount, lines: pa.RecordBatch
) -> tuple[dict[str, np.ndarray], CreditAccount]:
    """Apply lines to an account and return their ``CREDIT_SCHEMA`` records and the updated account.

    Returns add credit and purchases consume it.
    """
    costs = lines["line_cost"].to_numpy()
    balances = np.array(_compute_credit_balances(account.credit, costs))
    with np.errstate(all="ignore"):
        amounts_due = np.maximum(costs - balances[:-1], 0)
    positions = account.lines + np.arange(1, len(costs) + 1)
    records = {
        "line_position": positions,
        "credit_left": balances[1:],
        "amount_due": amounts_due,
    }
    return records, CreditAccount(account.lines + len(costs), float(balances[-1]))


def spending_of(lines: pa.RecordBatch) -> CreditUpdate:
    """Summarize one customer's consecutive lines as a :class:`CreditUpdate`."""
    costs = lines["line_cost"].to_numpy()
    return CreditUpdate(
        len(costs), sum(costs.tolist()), _compute_credit_balances(0.0, costs)[-1]
    )


def after_spending(account: CreditAccount, spending: CreditUpdate) -> CreditAccount:
    """Apply an update, returning the same account as :func:`settle_lines` would for the underlying lines."""
    credit = max(spending.least_credit, account.credit - spending.net_cost)
    return CreditAccount(account.lines + spending.lines, credit)


def chain_spending(earlier: CreditUpdate, later: CreditUpdate) -> CreditUpdate:
    """Compose two consecutive credit updates into one."""
    line_count, min_credit = after_spending(
        CreditAccount(earlier.lines, earlier.least_credit), later
    )
    return CreditUpdate(line_count, earlier.net_cost + later.net_cost, min_credit)


def _compute_credit_balances(initial_credit: float, costs: np.ndarray) -> list[float]:
    """Return the credit balance before each line and after the last.

    Avoids cumulative sums, which would lose precision after a very large cost.
    """
    return list(
        accumulate(
            costs.tolist(),
            lambda balance, cost: max(0.0, balance - cost),
            initial=initial_credit,
        )
    )


def no_pair_sums(subjects: int) -> np.ndarray:
    """Return a zeroed accumulator of pairwise score statistics.

    For each score pair (a, b), it holds the count and the sums of a, a * a and a * b over rows where both are
    non-null. The values are Python integers, so they never overflow and do not depend on merge order.
    """
    return np.zeros((4, subjects, subjects), object)


def add_pair_sums(sums: np.ndarray, scores: pa.RecordBatch) -> np.ndarray:
    """Add a batch of small integer scores to the pairwise sums, treating nulls as missing."""
    valid_mask = np.array(
        [score.is_valid().to_numpy(zero_copy_only=False) for score in scores], np.int64
    )
    values = np.array([score.fill_null(0).to_numpy() for score in scores], np.int64)
    batch_sums = [
        valid_mask @ valid_mask.T,
        values @ valid_mask.T,
        values**2 @ valid_mask.T,
        values @ values.T,
    ]
    return sums + np.array(batch_sums).astype(object)


def correlations(subjects: Sequence[str], sums: np.ndarray) -> dict[str, list]:
    """Compute ``CORRELATION_SCHEMA`` records for every pair of ``subjects``, including self-pairs."""
    counts, totals, squares, products = sums
    records = []
    for a, b in combinations_with_replacement(range(len(subjects)), 2):
        n = counts[a, b]
        total_a = totals[a, b]
        total_b = totals[b, a]
        scaled_cov = n * products[a, b] - total_a * total_b
        scaled_var_product = (n * squares[a, b] - total_a**2) * (
            n * squares[b, a] - total_b**2
        )
        record = {"score_a": subjects[a], "score_b": subjects[b], "n": n}
        record |= {
            "mean_a": total_a / n if n else None,
            "mean_b": total_b / n if n else None,
        }
        record["covariance"] = scaled_cov / (n * (n - 1)) if n > 1 else None
        record["correlation"] = (
            math.copysign(math.sqrt(scaled_cov**2 / scaled_var_product), scaled_cov)
            if scaled_var_product
            else None
        )
        records.append(record)
    return {name: [record[name] for record in records] for name in records[0]}
