"""Reference implementations of the token balance, holder and market analytics jobs."""

import math
import statistics
from collections import defaultdict
from itertools import accumulate, combinations

from chainlog import protocol
from chainlog.protocol import ZERO_ADDRESS
from tests.brute_force import basics
from tests.brute_force.basics import (
    changes,
    group_by,
    sort_by_chain_order,
    net_amount,
    transfers,
    typed_events,
)


def _total_volume(events):
    return sum(event.amount for event in events)


def _holders(events):
    balances = defaultdict(dict)
    for (token, address), entries in changes(events).items():
        if net_amount(entries) > 0:
            balances[token][address] = net_amount(entries)
    return balances


def token_balances(data):
    for balance_key, entries in changes(transfers(data)).items():
        received = sum(amount for amount, _ in entries if amount > 0)
        yield *balance_key, str(received), str(received - net_amount(entries)), str(
            net_amount(entries)
        ), entries[-1][1].block


def incremental_balance_merge(data):
    for balance_key, entries in changes(transfers(data)).items():
        if net_amount(entries):
            yield *balance_key, str(net_amount(entries)), max(
                event.id for _, event in entries
            )


def balance_history(data):
    for balance_key, entries in changes(transfers(data)).items():
        deltas = [
            (block, net_amount(group))
            for block, group in group_by(entries, lambda e: e[1].block).items()
            if net_amount(group)
        ]
        for position, (block, change) in enumerate(deltas, 1):
            valid_to = deltas[position][0] if position < len(deltas) else None
            yield *balance_key, block, valid_to, str(change), str(
                sum(delta for _, delta in deltas[:position])
            )


def time_weighted_balances(data):
    end_block = max((row.block_number for row in data.raw_events), default=0) + 1
    weights = defaultdict(dict)
    for token, address, valid_from, valid_to, _, balance in balance_history(data):
        if int(balance) > 0:
            blocks_held = (end_block if valid_to is None else valid_to) - valid_from
            weights[token][address] = (
                weights[token].get(address, 0) + int(balance) * blocks_held
            )
    return [
        (token, a, str(w), w / sum(by_holder.values()))
        for token, by_holder in weights.items()
        for a, w in by_holder.items()
    ]


def fifo_lot_matching(data):
    events = [
        event
        for event in transfers(data)
        if event.amount and event.sender != event.recipient
    ]
    for balance_key, entries in changes(events).items():
        lots, disposals = (
            [[abs(a), event] for a, event in entries if a * sign > 0]
            for sign in (1, -1)
        )
        while lots and disposals:
            (available, lot), (unmatched, disposal) = lots[0], disposals[0]
            yield lot.id, disposal.id, *balance_key, str(
                min(available, unmatched)
            ), disposal.block - lot.block
            for queue in (lots, disposals):
                queue[0][0] -= min(available, unmatched)
                if not queue[0][0]:
                    queue.pop(0)


def token_daily_volume(data):
    entries = basics.get_latest_entries(data)
    for (token, day), events in group_by(
        transfers(data), lambda event: (event.token, event.day)
    ).items():
        entry, scaled_volume = entries.get(token), None
        if entry and entry.decimals in range(256):
            whole, fraction = divmod(_total_volume(events), 10**entry.decimals)
            scaled_volume = (
                f"{whole}.{fraction:0{entry.decimals}d}".rstrip("0")
                if fraction
                else str(whole)
            )
        party_counts = len({event.sender for event in events}), len(
            {event.recipient for event in events}
        )
        yield token, day, entry and entry.symbol, len(events), *party_counts, str(
            _total_volume(events)
        ), scaled_volume


def token_supply_history(data):
    supply = defaultdict(int)
    mints_and_burns = [
        event for event in transfers(data) if ZERO_ADDRESS in event.parties
    ]
    for (token, day), events in group_by(
        mints_and_burns, lambda event: (event.token, event.day)
    ).items():
        minted, burned = (
            _total_volume(e for e in events if e.parties[side] == ZERO_ADDRESS)
            for side in (0, 1)
        )
        supply[token] += minted - burned
        yield token, day, str(minted), str(burned), str(supply[token])


def largest_transfers(data):
    for token, events in group_by(transfers(data), lambda event: event.token).items():
        for rank, event in enumerate(
            sorted(events, key=lambda event: -event.amount)[:10], 1
        ):
            yield token, rank, event.id, event.block, *event.parties, str(event.amount)


def transaction_net_flows(data):
    for group_key, events in group_by(
        transfers(data), lambda event: (event.transaction, event.token)
    ).items():
        for address in {party for event in events for party in event.parties}:
            net_flow = sum(
                e.amount * ((e.recipient == address) - (e.sender == address))
                for e in events
            )
            if net_flow:
                yield *group_key, address, str(net_flow), sum(
                    address in event.parties for event in events
                )


def exchange_daily_flows(data):
    exchange_wallets = basics.get_labeled_addresses(data, "exchange", "deposit")
    external_flows = [
        e
        for e in transfers(data)
        if (e.sender in exchange_wallets) != (e.recipient in exchange_wallets)
    ]
    for group_key, events in group_by(
        external_flows, lambda event: (event.token, event.day)
    ).items():
        inflows, outflows = (
            [event for event in events if event.parties[side] in exchange_wallets]
            for side in (1, 0)
        )
        amounts = (
            _total_volume(inflows),
            _total_volume(outflows),
            _total_volume(inflows) - _total_volume(outflows),
        )
        yield *group_key, len(inflows), len(outflows), *map(str, amounts)


def open_allowances(data):
    approvals = typed_events(sort_by_chain_order(data), [protocol.APPROVAL], 3, 1)
    for allowance_key, logs in group_by(
        approvals, lambda log: (log.token, *log.parties)
    ).items():
        if allowance := logs[-1].slots[0]:
            yield *allowance_key, str(allowance), allowance == 2**256 - 1, logs[
                -1
            ].block, len(logs)


def spender_exposure(data):
    balances = _holders(transfers(data))
    funded_allowances = [
        row for row in open_allowances(data) if row[1] in balances[row[0]]
    ]
    for (token, spender), allowances in group_by(
        funded_allowances, lambda row: (row[0], row[2])
    ).items():
        exposure = sum(
            min(int(allowance), balances[token][owner])
            for _, owner, _, allowance, *_ in allowances
        )
        yield token, spender, len(allowances), sum(row[4] for row in allowances), str(
            exposure
        )


def nft_current_owners(data):
    nft_transfers = typed_events(sort_by_chain_order(data), [protocol.TRANSFER], 4)
    for nft_key, logs in group_by(
        nft_transfers, lambda log: (log.token, str(int(log.topics[3], 16)))
    ).items():
        if logs[-1].parties[1] != ZERO_ADDRESS:
            yield *nft_key, logs[-1].parties[1], logs[-1].block, len(logs)


def top_holders(data):
    for token, balances in _holders(transfers(data)).items():
        for rank, (address, balance) in enumerate(
            sorted(balances.items(), key=lambda h: (-h[1], h[0]))[:20], 1
        ):
            yield token, rank, address, str(balance), balance / sum(balances.values())


def holder_concentration(data):
    for token, holders in _holders(transfers(data)).items():
        balances, count, total = (
            sorted(holders.values()),
            len(holders),
            sum(holders.values()),
        )
        gini = sum(
            (2 * rank - count - 1) * balance for rank, balance in enumerate(balances, 1)
        ) / (count * total)
        nakamoto = next(
            size
            for size, cumsum in enumerate(accumulate(reversed(balances)), 1)
            if 2 * cumsum > total
        )
        yield token, count, str(total), gini, nakamoto


def daily_holder_counts(data):
    for token, events in group_by(transfers(data), lambda event: event.token).items():
        prev_holders = set()
        for day in sorted({event.day for event in events}):
            holders = set(
                _holders([event for event in events if event.day <= day])[token]
            )
            yield token, day, len(holders), len(holders - prev_holders), len(
                prev_holders - holders
            )
            prev_holders = holders


def token_audience_overlap(data):
    for (token_a, a), (token_b, b) in combinations(
        sorted(_holders(transfers(data)).items()), 2
    ):
        if (shared_count := len(a.keys() & b.keys())) >= 3:
            yield token_a, token_b, shared_count, len(a), len(b), shared_count / len(
                a.keys() | b.keys()
            )


def _iter_swaps(data):
    for swap in typed_events(sort_by_chain_order(data), [protocol.SWAPPED], 2, 2):
        swap.base, swap.quote = map(basics.signed, swap.slots)
        if swap.base * swap.quote < 0:
            yield swap


def pool_price_candles(data):
    for group_key, swaps in group_by(
        _iter_swaps(data), lambda swap: (swap.token, swap.block // 300)
    ).items():
        prices = [abs(swap.quote / swap.base) for swap in swaps]
        base = sum(abs(swap.base) for swap in swaps)
        quote = sum(abs(swap.quote) for swap in swaps)
        yield *group_key, prices[0], max(prices), min(prices), prices[
            -1
        ], quote / base, len(swaps), str(base), str(quote)


def sandwich_swaps(data):
    for group_key, swaps in group_by(
        _iter_swaps(data), lambda swap: (swap.token, swap.block)
    ).items():
        for front, victim, back in zip(swaps, swaps[1:], swaps[2:], strict=False):
            is_sandwiched = front.parties == back.parties != victim.parties
            has_distinct_txs = (
                len({front.transaction, victim.transaction, back.transaction}) == 3
            )
            if (
                is_sandwiched
                and has_distinct_txs
                and front.base * victim.base > 0 > front.base * back.base
            ):
                profits = str(-front.base - back.base), str(-front.quote - back.quote)
                yield victim.id, front.id, back.id, *group_key, *front.parties, *victim.parties, *profits


def transfers_at_pool_price(data):
    entries = basics.get_latest_entries(data)
    latest_reserves = {}
    for row in sort_by_chain_order(data):
        for reserves in typed_events([row], [protocol.RESERVES], 1, 2):
            pool = entries.get(reserves.token)
            if (
                pool
                and pool.contract_kind == "pool"
                and pool.base_token is not None
                and all(reserves.slots)
            ):
                latest_reserves[pool.base_token.lower()] = (
                    reserves,
                    pool.quote_token and pool.quote_token.lower(),
                )
        for event in basics.as_transfers([row]):
            reserves, quote_token = latest_reserves.get(event.token, (None, None))
            value = reserves and event.amount * reserves.slots[1] / reserves.slots[0]
            yield event.id, event.token, str(
                event.amount
            ), reserves and reserves.id, quote_token, value


def vault_daily_flows(data):
    shares = defaultdict(int)
    flows = typed_events(
        sort_by_chain_order(data), [protocol.STAKED, protocol.UNSTAKED], 2, 2
    )
    for (vault, day), logs in group_by(flows, lambda log: (log.token, log.day)).items():
        assets = (
            sum(e.slots[0] for e in logs if e.topics[0] == sig)
            for sig in (protocol.STAKED, protocol.UNSTAKED)
        )
        shares[vault] += sum(
            log.slots[1] if log.topics[0] == protocol.STAKED else -log.slots[1]
            for log in logs
        )
        prices = [None] + [log.slots[0] / log.slots[1] for log in logs if log.slots[1]]
        yield vault, day, *map(str, assets), str(shares[vault]), prices[-1]


def transfer_amount_outliers(data):
    cutoff_block = (
        max((row.block_number for row in data.raw_events), default=0) - 50_400
    )
    for token, events in group_by(
        (e for e in transfers(data) if e.amount), lambda event: event.token
    ).items():
        baseline = [
            math.log10(event.amount) for event in events if event.block <= cutoff_block
        ]
        can_fit = len(baseline) >= 30 and statistics.stdev(baseline) >= 0.01
        model = statistics.NormalDist.from_samples(baseline) if can_fit else None
        for event in events:
            if event.block > cutoff_block:
                z_score = model and model.zscore(math.log10(event.amount))
                yield event.id, token, z_score, model and abs(z_score) > 3
