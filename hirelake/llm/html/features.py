"""Model features for DOM nodes, derived from each node's subtree, ancestors and siblings."""

import numpy as np

from hirelake.llm.html.dom import HINTS, ROLES, Nodes


def node_features(nodes: Nodes) -> dict[str, np.ndarray]:
    """Return per-node feature arrays by name. *Prose* is text outside links and boilerplate."""
    num_nodes = len(nodes.parents)
    node_ids = np.arange(num_nodes)
    ends = np.array(nodes.ends)
    is_root = np.array(nodes.parents) < 0
    parent = np.where(is_root, node_ids, nodes.parents)
    root = np.maximum.accumulate(node_ids * is_root)
    roles = np.array(nodes.roles)
    hints = np.array(nodes.hints)
    has_role = {name: roles == role for role, name in enumerate(ROLES)}
    has_hint = {name: hints >> bit & 1 == 1 for bit, name in enumerate(HINTS)}

    def prefix_sum(values: np.ndarray) -> np.ndarray:
        return np.append(0, np.cumsum(values))

    def sum_over_subtree(values: np.ndarray) -> np.ndarray:
        return prefix_sum(values)[ends] - prefix_sum(values)[:-1]

    def sum_from_root(values: np.ndarray) -> np.ndarray:
        return np.cumsum(values - np.bincount(ends, values, num_nodes + 1)[:-1])

    def max_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
        maxima = np.zeros(num_nodes, values.dtype)
        np.maximum.at(maxima, groups, values)
        return maxima[groups]

    own_chars = np.fromiter(map(len, nodes.texts), np.intp, num_nodes)
    punctuation_counts = [text.count(".") + text.count(",") for text in nodes.texts]
    boilerplate_depth = sum_from_root(
        has_role["furniture"] | has_hint["clutter"] | has_hint["comments"]
    )
    own_non_link_chars = own_chars - nodes.linked
    # Ignore boilerplate markers that cover all non-link text: some sites wrap the whole page in a
    # form, or in a container named after its sidebar.
    is_boilerplate = boilerplate_depth > 0
    is_boilerplate &= sum_over_subtree(own_non_link_chars * ~is_boilerplate)[root] > 0
    own_prose_chars = own_non_link_chars * ~is_boilerplate
    total_chars = sum_over_subtree(own_chars)
    non_link_chars = sum_over_subtree(own_non_link_chars)
    prose_chars = sum_over_subtree(own_prose_chars)
    block_counts = sum_over_subtree(has_role["text"])
    control_counts = sum_over_subtree(np.array(nodes.controls))

    # The core is the element with the most prose directly inside it or its children.
    content_scores = (
        np.bincount(parent, own_prose_chars * ~has_role["paragraph"][parent], num_nodes)
        / 2
    )
    content_scores += np.bincount(parent[parent], own_prose_chars, num_nodes)
    is_core = (content_scores == max_by_group(content_scores, root)) & (
        content_scores > 0
    )
    is_title = has_role["title"] & (prose_chars > 0)

    by_parent = np.lexsort((node_ids, parent))
    by_parent = by_parent[~is_root[by_parent]]
    left, right = by_parent[:-1], by_parent[1:]
    same_parent = parent[left] == parent[right]
    prev_sibling = np.full(num_nodes, num_nodes)
    next_sibling = np.full(num_nodes, num_nodes)
    prev_sibling[right[same_parent]], next_sibling[left[same_parent]] = (
        left[same_parent],
        right[same_parent],
    )
    _, role_groups, role_group_sizes = np.unique(
        parent * len(ROLES) + roles, return_inverse=True, return_counts=True
    )

    def sum_over_siblings(values: np.ndarray) -> np.ndarray:
        return np.bincount(parent, values * ~is_root, num_nodes)[parent]

    # A single block's share of the page mostly reflects page length, so use the shares of its
    # nearest ancestor with multiple blocks.
    group = np.where(block_counts > 1, node_ids, parent)
    while not np.array_equal(group, group[group]):
        group = group[group]

    link_density = _safe_ratio(total_chars - non_link_chars, total_chars)
    return {
        **{f"is_{name}": flags for name, flags in has_role.items()},
        **{f"named_{name}": flags for name, flags in has_hint.items()},
        **{
            f"in_named_{name}": sum_from_root(flags) for name, flags in has_hint.items()
        },
        **{
            f"in_{name}": sum_from_root(has_role[name])
            for name in (
                "paragraph",
                "title",
                "heading",
                "list",
                "article",
                "main",
                "header",
            )
        },
        "in_furniture": boilerplate_depth,
        "marked": is_boilerplate,
        "characters": total_chars,
        "blocks": block_counts,
        "block_length": _safe_ratio(total_chars, block_counts),
        "text_density": _safe_ratio(
            total_chars, sum_over_subtree(np.array(nodes.tags))
        ),
        "link_density": link_density,
        "stop_density": _safe_ratio(
            sum_over_subtree(np.array(punctuation_counts)), total_chars
        ),
        "controls": control_counts,
        "share_of_page": _safe_ratio(non_link_chars[group], non_link_chars[root]),
        "share_of_prose": _safe_ratio(prose_chars[group], prose_chars[root]),
        "group_link_density": link_density[group],
        "group_controls": control_counts[group],
        "holds_title": sum_over_subtree(is_title),
        "titles_before": prefix_sum(is_title)[:-1] - prefix_sum(is_title)[root],
        "titles_after": prefix_sum(is_title)[ends[root]] - prefix_sum(is_title)[ends],
        "holds_core": sum_over_subtree(is_core),
        "in_core": sum_from_root(is_core),
        "after_core": prefix_sum(is_core)[:-1] - prefix_sum(is_core)[root],
        "holds_article": sum_over_subtree(has_role["article"]),
        "page_has_article": sum_over_subtree(has_role["article"] & ~is_boilerplate)[
            root
        ]
        > 0,
        "depth": sum_from_root(~is_root),
        "depth_below_title": sum_from_root(sum_over_subtree(is_title) == 0),
        "outer_share_of_prose": _safe_ratio(
            prose_chars[parent[group]], prose_chars[root]
        ),
        "siblings": sum_over_siblings(np.ones(num_nodes)),
        "siblings_alike": role_group_sizes[role_groups],
        "sibling_paragraphs": sum_over_siblings(has_role["paragraph"]),
        "share_of_largest_sibling": _safe_ratio(
            non_link_chars, max_by_group(non_link_chars * ~is_root, parent)
        ),
        "previous_prose": np.append(prose_chars, -1)[prev_sibling],
        "following_prose": np.append(prose_chars, -1)[next_sibling],
        "following_link_density": np.append(link_density, -1)[next_sibling],
    }


def feature_matrix(nodes: Nodes) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node."""
    return np.array(list(node_features(nodes).values()), np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
