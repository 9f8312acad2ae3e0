"""Reference implementation of connected components using union-find."""


def reference_connected_components(edges) -> dict:
    """Map each node in ``edges`` to the smallest node in its component."""
    parents = {}

    def find_root(node):
        while parents.setdefault(node, node) != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
