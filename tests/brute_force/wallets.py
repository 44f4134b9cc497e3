"""Reference implementations of the wallet reports and payment graph algorithms."""

from collections import Counter, defaultdict

from chainlog.protocol import ZERO_ADDRESS
from tests.brute_force import basics
from tests.brute_force.basics import group_by, payments, transfers


def wallet_profiles(data):
    events_by_address = defaultdict(list)
    for event in transfers(data):
        for address in set(event.parties) - {ZERO_ADDRESS}:
            events_by_address[address].append(event)
    for address, events in events_by_address.items():
        counterparties = Counter(
            party
            for e in events
            for party in e.parties
            if party not in (address, ZERO_ADDRESS)
        )
        transfer_counts = (
            sum(event.parties[side] == address for event in events) for side in (0, 1)
        )
        distinct_counts = len({event.token for event in events}), len(
            {event.day for event in events}
        )
        top_counterparty = min(
            ((-count, party) for party, count in counterparties.items()),
            default=(0, None),
        )[1]
        yield address, *transfer_counts, *distinct_counts, events[0].block, events[
            -1
        ].block, len(counterparties), top_counterparty


def wallet_retention_cohorts(data):
    outgoing = [
        event
        for event in transfers(data)
        if event.amount and event.sender != ZERO_ADDRESS
    ]
    counts = Counter()
    for (token, _), events in group_by(
        outgoing, lambda event: (event.token, event.sender)
    ).items():
        counts.update(
            {(token, events[0].day, event.day - events[0].day) for event in events}
        )
    return [
        (*key, count, counts[*key[:2], 0], count / counts[*key[:2], 0])
        for key, count in counts.items()
    ]


def round_trip_transfers(data):
    for events in group_by(
        payments(data), lambda event: (event.token, event.amount)
    ).values():
        for index, event in enumerate(events):
            reversal = next(
                (
                    later
                    for later in events[index:]
                    if later.parties == event.parties[::-1]
                ),
                None,
            )
            if reversal and reversal.block - event.block <= 7200:
                yield event.id, reversal.id, event.token, *event.parties, str(
                    event.amount
                ), reversal.block - event.block


def lookalike_address_poisoning(data):
    events = [
        e
        for e in transfers(data)
        if e.sender != e.recipient and ZERO_ADDRESS not in e.parties
    ]
    payment_counts = Counter(tuple(event.parties) for event in events if event.amount)
    seen_pairs, payees = set(), defaultdict(set)
    for event in events:
        for victim, counterparty in (event.parties, event.parties[::-1]):
            if (victim, counterparty) not in seen_pairs:
                seen_pairs.add((victim, counterparty))
                for payee in payees[victim]:
                    if (payee[:6], payee[-4:]) == (counterparty[:6], counterparty[-4:]):
                        yield victim, payee, counterparty, event.id, payment_counts[
                            victim, counterparty
                        ]
        if event.amount:
            payees[event.sender].add(event.recipient)


def _find_reachable(start, adjacency):
    visited, queue = {start}, [start]
    for node in queue:
        queue.extend(adjacency[node] - visited)
        visited |= adjacency[node]
    return visited


def _build_adjacency(edges):
    adjacency = defaultdict(set)
    for source, target in edges:
        adjacency[source].add(target)
    return adjacency


def wallet_components(data):
    adjacency = _build_adjacency(
        edge
        for event in payments(data)
        for edge in (event.parties, event.parties[::-1])
    )
    unvisited = set(adjacency)
    while unvisited:
        component = _find_reachable(min(unvisited), adjacency)
        unvisited -= component
        yield from ((address, min(component), len(component)) for address in component)


def first_funder_roots(data):
    origins = {}
    for event in payments(data):
        _, root, depth = origins.setdefault(event.sender, (None, event.sender, 0))
        origins.setdefault(event.recipient, (event.sender, root, depth + 1))
    tree_sizes = Counter(root for _, root, _ in origins.values())
    return [
        (address, *origin, tree_sizes[origin[1]]) for address, origin in origins.items()
    ]


def wallet_pagerank(data):
    events = payments(data)
    out_degree = Counter(e.sender for e in events)
    wallets = {party for e in events for party in e.parties}
    scores = {wallet: 1 / len(wallets) for wallet in wallets}
    for _ in range(20):
        dangling_share = sum(
            score / len(wallets)
            for wallet, score in scores.items()
            if not out_degree[wallet]
        )
        contributions = dict.fromkeys(wallets, dangling_share)
        for event in events:
            contributions[event.recipient] += (
                scores[event.sender] / out_degree[event.sender]
            )
        scores = {
            wallet: 0.15 / len(wallets) + 0.85 * contribution
            for wallet, contribution in contributions.items()
        }
    return scores.items()


def circular_flow_groups(data):
    for token, events in group_by(payments(data), lambda event: event.token).items():
        forward = _build_adjacency(e.parties for e in events)
        backward = _build_adjacency(e.parties[::-1] for e in events)
        for address in {event.sender for event in events}:
            component = _find_reachable(address, forward) & _find_reachable(
                address, backward
            )
            if len(component) > 1:
                yield token, address, min(component), len(component), sum(
                    component.issuperset(e.parties) for e in events
                )


def trace_flagged_funds(data):
    flagged = basics.get_labeled_addresses(data, "phishing")
    reached = {}
    for event in payments(data):
        hops = (
            1
            if event.sender in flagged
            else reached.get((event.token, event.sender), (6,))[0] + 1
        )
        if hops <= 6:
            known_hops, first_block = reached.get(
                (event.token, event.recipient), (hops, event.block)
            )
            reached[event.token, event.recipient] = min(hops, known_hops), first_block
    return [
        (*balance_key, *trace)
        for balance_key, trace in reached.items()
        if balance_key[1] not in flagged
    ]


def proportional_taint(data):
    flagged = basics.get_labeled_addresses(data, "phishing")
    balances = defaultdict(int)
    taint_ratios = defaultdict(float)
    for event in transfers(data):
        if event.amount and event.sender != event.recipient:
            sender = (event.token, event.sender)
            recipient = (event.token, event.recipient)
            sender_ratio = (
                0
                if event.sender == ZERO_ADDRESS
                else 1 if event.sender in flagged else taint_ratios[sender]
            )
            balances[sender] = max(0, balances[sender] - event.amount)
            tainted_amount = (
                taint_ratios[recipient] * balances[recipient]
                + sender_ratio * event.amount
            )
            balances[recipient] += event.amount
            taint_ratios[recipient] = tainted_amount / balances[recipient]
    return [
        (*k, str(amount), taint_ratios[k])
        for k, amount in balances.items()
        if amount and k[1] != ZERO_ADDRESS
    ]
