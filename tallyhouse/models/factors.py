"""Linear algebra for the ALS recommender, applied to one block of customers or items at a time."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RANK = 16
_CONFIDENCE = 3.0
_L2_PENALTY = 0.5
_PURCHASES_PER_BATCH = 4096
_CUSTOMERS_PER_BATCH = 512
_UPPER_TRIANGLE = np.triu_indices(RANK)


def total_terms(items: pa.Table) -> pa.Table:
    """Sum an item block's normal equation terms that all customers share, buyers or not."""
    return pa.table(
        {
            "sums": _to_list_array(
                _normal_equation_terms(_to_matrix(items["factors"])).sum(
                    axis=0, keepdims=True
                )
            )
        }
    )


def solve_customers(
    customers: pa.Table, items: pa.Table, global_sums: np.ndarray
) -> pa.Table:
    """Solve for and append customer ``factors``, given the factors of their purchased ``items``."""
    customer_idx, item_idx = _get_purchase_indices(customers, items["item_id"])
    customer_sums = _sum_by_group(
        customer_idx,
        len(customers),
        _normal_equation_terms(_to_matrix(items["factors"])),
        item_idx,
    )
    return customers.append_column(
        "factors", _to_list_array(_solve_least_squares(customer_sums, global_sums))
    )


def item_sums(customers: pa.Table) -> pa.Table:
    """Compute a customer block's partial sums of normal equation terms for each purchased item.

    A final row with a null ``item_id`` holds the sums over all customers in the block.
    """
    item_ids = pc.unique(pc.list_flatten(customers["item_ids"]))
    customer_idx, item_idx = _get_purchase_indices(customers, item_ids)
    order = np.argsort(item_idx, kind="stable")
    terms = _normal_equation_terms(_to_matrix(customers["factors"]))
    sums = np.vstack(
        [
            _sum_by_group(item_idx[order], len(item_ids), terms, customer_idx[order]),
            terms.sum(axis=0),
        ]
    )
    return pa.table(
        {"item_id": [*item_ids.to_pylist(), None], "sums": _to_list_array(sums)}
    )


def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
    """Merge partial sums from :func:`item_sums` into one row per item."""
    item_ids, item_idx = np.unique(
        partial_sums["item_id"].to_numpy(), return_inverse=True
    )
    order = np.argsort(item_idx, kind="stable")
    sums = _sum_by_group(
        item_idx[order], len(item_ids), _to_matrix(partial_sums["sums"]), order
    )
    return pa.table({"item_id": item_ids, "sums": _to_list_array(sums)})


def solve_items(sums: pa.Table, global_sums: np.ndarray) -> pa.Table:
    factors = _solve_least_squares(_to_matrix(sums["sums"]), global_sums)
    return pa.table({"item_id": sums["item_id"], "factors": _to_list_array(factors)})


def select_top_items(customers: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Return each customer's top ``k`` unpurchased ``items``, breaking ties by lowest item id."""
    schema = pa.schema(
        {"customer_id": pa.int64(), "item_id": pa.int64(), "score": pa.float64()}
    )
    items, results = items.sort_by("item_id"), []
    for batch in customers.to_batches(_CUSTOMERS_PER_BATCH) if len(items) else ():
        # Round for determinism: further digits depend on floating-point summation order.
        scores = (
            _to_matrix(batch["factors"], RANK) @ _to_matrix(items["factors"]).T
        ).round(8)
        scores[_get_purchase_indices(batch, items["item_id"])] = -np.inf
        customer_idx = np.arange(len(scores))
        for _ in range(k):
            top_idx = scores.argmax(axis=1)
            top_scores = scores[customer_idx, top_idx]
            scores[customer_idx, top_idx] = -np.inf
            columns = [
                batch["customer_id"],
                items["item_id"].to_numpy()[top_idx],
                top_scores,
            ]
            results.append(
                pa.record_batch(columns, schema=schema).filter(np.isfinite(top_scores))
            )
    return pa.Table.from_batches(results, schema)


def _get_purchase_indices(
    customers: pa.Table, item_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the customer and item indices of each purchase of an item in ``item_ids``."""
    item_idx = pc.index_in(pc.list_flatten(customers["item_ids"]), item_ids)
    lengths = pc.list_value_length(customers["item_ids"]).to_numpy()
    customer_idx = np.repeat(np.arange(len(customers)), lengths)
    return (
        customer_idx[item_idx.is_valid().to_numpy(False)],
        item_idx.drop_null().to_numpy(),
    )


def _sum_by_group(
    group_ids: np.ndarray, num_groups: int, terms: np.ndarray, row_idx: np.ndarray
) -> np.ndarray:
    """Sum ``terms[row_idx]`` by ``group_ids``, which must be sorted."""
    sums = np.zeros((num_groups, terms.shape[1]))
    for start in range(0, len(group_ids), _PURCHASES_PER_BATCH):
        batch = slice(start, start + _PURCHASES_PER_BATCH)
        batch_groups, offsets = np.unique(group_ids[batch], return_index=True)
        sums[batch_groups] += np.add.reduceat(terms[row_idx[batch]], offsets)
    return sums


def _normal_equation_terms(factors: np.ndarray) -> np.ndarray:
    """Return each row's terms: its outer product's upper triangle, its factors and a count."""
    outer = factors[:, _UPPER_TRIANGLE[0]] * factors[:, _UPPER_TRIANGLE[1]]
    return np.hstack([outer, factors, np.ones((len(factors), 1))])


def _solve_least_squares(row_sums: np.ndarray, global_sums: np.ndarray) -> np.ndarray:
    """Solve weighted least squares for each row from its purchase terms and the global sums."""
    triu_size = len(_UPPER_TRIANGLE[0])
    lhs = np.empty((len(row_sums), RANK, RANK))
    lhs[:, *_UPPER_TRIANGLE] = lhs[:, *_UPPER_TRIANGLE[::-1]] = (
        global_sums[:triu_size] + _CONFIDENCE * row_sums[:, :triu_size]
    )
    lhs += _L2_PENALTY * np.maximum(row_sums[:, -1], 1)[:, None, None] * np.eye(RANK)
    rhs = (1 + _CONFIDENCE) * row_sums[:, triu_size:-1, None]
    return np.linalg.solve(lhs, rhs)[:, :, 0]


def _to_matrix(list_array: pa.ChunkedArray, width: int = -1) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), width)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
