"""Sequential Louvain method as published (one node move at a time), on an edge list that allows parallel edges."""

from collections import Counter, defaultdict


def modularity(edges, labels):
    volumes = Counter(labels[node] for edge in edges for node in edge)
    internal_fraction = sum(labels[a] == labels[b] for a, b in edges) / len(edges)
    return internal_fraction - sum(
        (volume / volumes.total()) ** 2 for volume in volumes.values()
    )


def detect_communities(edges):
    adjacency = defaultdict(list)
    for a, b in edges:
        adjacency[a].append(b)
        adjacency[b].append(a)
    labels = {node: node for node in adjacency}
    volumes = {node: len(neighbors) for node, neighbors in adjacency.items()}
    while True:
        prev_labels = dict(labels)
        for node, neighbors in adjacency.items():
            volumes[labels[node]] -= len(neighbors)
            weights = Counter(
                labels[neighbor] for neighbor in neighbors if neighbor != node
            )
            gains = {
                c: 2 * len(edges) * weights[c] - len(neighbors) * volumes[c]
                for c in [labels[node], *weights]
            }
            labels[node] = max(gains, key=gains.get)
            volumes[labels[node]] += len(neighbors)
        if labels == prev_labels:
            break
    if len(set(labels.values())) == len(labels):
        return labels
    merged_labels = detect_communities([(labels[a], labels[b]) for a, b in edges])
    return {node: merged_labels[label] for node, label in labels.items()}
