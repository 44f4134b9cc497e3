"""Proportional (haircut) taint analysis: the share of each holding that originates from a set of source wallets.

Holdings and per-transfer mixing ratios do not depend on taint, so they are computed with running aggregates.
Only the tainted shares need a sequential replay. Each token's history, from its first tainted payment onward,
is split into slices of bounded size, and iteration ``n`` replays slice ``n`` of all tokens in parallel. A wallet's
closing share is written to the partition of the next slice it appears in. Each transfer is therefore replayed
at most once, and an iteration reads only its own slices and their opening shares.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from chainlog.functions import exact
from chainlog.operators.decoding import transfers, explode_wallet_legs
from chainlog.operators.directory import add_membership_flags
from chainlog.operators.groups import derive_columns
from chainlog.operators.ordered import (
    exact_running_sum,
    first_after,
    max_before,
    with_running_aggregates,
    running_sum,
)
from chainlog.protocol import ZERO_ADDRESS
from chainlog.schemas import CHAIN_ORDER
from chainlog.sources.filesystem import FileSystem
from chainlog.workspace import materialize, new_folder

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_TRANSFERS = 500_000

_WALLET_KEY = ["token", "address"]
_SHARES_SCHEMA = "token STRING, address STRING, share DOUBLE"

# Sentinel slice IDs: before a token's first tainted payment, and after a wallet's last transfer.
_BEFORE, _AFTER = -1, -2


def compute_tainted_holdings(
    events: DataFrame, sources: DataFrame, slice_transfers: int = SLICE_TRANSFERS
) -> DataFrame:
    """Return each positive final ``holding`` and the ``tainted_share`` that came from an ``address`` in ``sources``.

    Unlike a balance, a holding is floored at zero when incomplete history makes a wallet appear to overspend.
    """
    value_transfers = transfers(events).where("has_value AND sender != recipient")
    value_transfers = value_transfers.select(
        "token", *CHAIN_ORDER, "sender", "recipient", "amount"
    )
    flagged = add_membership_flags(
        value_transfers, sources.where(f"address != '{ZERO_ADDRESS}'"), dirty="sender"
    )
    history = with_running_aggregates(
        flagged,
        ["token"],
        CHAIN_ORDER,
        step=running_sum("1"),
        taints=running_sum("int(dirty)"),
    )
    sliced = derive_columns(
        history, slice=f"if(taints > 0, (step - 1) DIV {slice_transfers}, {_BEFORE})"
    )
    legs = _with_holdings(explode_wallet_legs(sliced.drop(*CHAIN_ORDER, "taints")))
    legs_with_ratios = derive_columns(
        legs,
        kept=f"if(incoming, {exact.ratio(exact.subtract('holding', 'amount'), 'holding')}, NULL)",
        added=f"if(incoming, {exact.ratio('amount', 'holding')}, NULL)",
    )
    ledger = materialize(legs_with_ratios, partition_by=["slice"])
    holdings = ledger.where(f"next_slice = {_AFTER} AND holding != '0'").join(
        _compute_final_shares(ledger), _WALLET_KEY, "left"
    )
    return holdings.selectExpr(
        *_WALLET_KEY, "holding", "least(coalesce(share, 0), 1) AS tainted_share"
    )


def _with_holdings(sides: DataFrame) -> DataFrame:
    """Add ``holding`` (the running balance plus the largest deficit so far) and ``next_slice`` to each transfer leg."""
    balances = with_running_aggregates(
        sides,
        _WALLET_KEY,
        ["step"],
        balance=exact_running_sum("change"),
        next_slice=first_after("slice"),
    )
    abs_balance = exact.absolute_value("balance")
    deficit_expr = f"if({exact.is_negative('balance')}, struct(length({abs_balance}) AS digits, {abs_balance} AS amount), NULL)"
    return derive_columns(
        with_running_aggregates(
            balances.drop("change"),
            _WALLET_KEY,
            ["step"],
            deepest=max_before(deficit_expr),
        ),
        holding=f"greatest(if(deepest IS NULL, balance, {exact.add('balance', 'deepest.amount')}), '0')",
        next_slice=f"coalesce(next_slice, {_AFTER})",
    ).drop("balance", "deepest")


def _compute_final_shares(ledger: DataFrame) -> DataFrame:
    """Replay the slices in order and return each wallet's final tainted share, omitting zero shares."""
    spark = ledger.sparkSession
    shares_dir = new_folder(ledger.sparkSession, "shares")
    fs = FileSystem(spark, shares_dir)
    fs.create(shares_dir)
    fs.delete_on_exit(shares_dir)

    def read_shares(slice_id: int) -> DataFrame:
        fs.create(f"{shares_dir}/next_slice={slice_id}")
        return spark.read.schema(_SHARES_SCHEMA).parquet(
            f"{shares_dir}/next_slice={slice_id}"
        )

    first_slice, last_slice = (
        ledger.where("slice >= 0")
        .selectExpr("coalesce(min(slice), 0)", "coalesce(max(slice), -1)")
        .first()
    )
    for slice_id in range(first_slice, last_slice + 1):
        legs_by_token = (
            ledger.where(f"slice = {slice_id}")
            .drop("amount", "holding")
            .groupBy("token")
        )
        shares = legs_by_token.cogroup(
            read_shares(slice_id).groupBy("token")
        ).applyInPandas(_replay, f"{_SHARES_SCHEMA}, next_slice LONG")
        shares.write.partitionBy("next_slice").parquet(shares_dir, mode="append")
    return read_shares(_AFTER)


def _replay(sides: pd.DataFrame, openings: pd.DataFrame) -> pd.DataFrame:
    """Compute closing shares for one slice of one token. Uses a loop because each step depends on the previous one."""
    sides = sides.sort_values("step")
    closing = sides.drop_duplicates("address", keep="last")
    wallets = pd.Index(closing["address"])
    incoming = sides[sides["incoming"]]
    # Append two sentinel accounts: index -2 for tainted senders (share 1) and -1 for the zero address (share 0).
    shares = [
        *openings.set_index("address")["share"].reindex(wallets, fill_value=0.0),
        1.0,
        0.0,
    ]
    senders = np.where(
        incoming["dirty"], -2, wallets.get_indexer(incoming["counterparty"])
    )
    columns = (
        senders,
        wallets.get_indexer(incoming["address"]),
        incoming["kept"],
        incoming["added"],
    )
    for sender, recipient, existing_ratio, incoming_ratio in zip(
        *(column.tolist() for column in columns), strict=True
    ):
        shares[recipient] = (
            existing_ratio * shares[recipient] + incoming_ratio * shares[sender]
        )
    closing = closing[[*_WALLET_KEY, "next_slice"]].assign(share=shares[:-2])
    return closing[closing["share"] > 0]
