"""Van Emde Boas layout for a single Merkle tree block (Prokop, 1999).

The block is recursively split at half its height, storing the top half first and then each subtree below it. The
layout is cache-oblivious: a leaf-to-root path touches few cache lines or pages, regardless of their size. A node's
address is computed from its level and index, and partially filled trailing subtrees leave no gaps.
"""

import hashlib
from binascii import hexlify

import numpy as np

DIGEST_BYTES = 32

_HEX_DIGITS = 2 * DIGEST_BYTES


class BlockLayout:
    """Node addresses for a block with ``num_leaves`` leaves at level 0 and the root at level ``height``."""

    def __init__(self, fan_out: int, height: int, num_leaves: int) -> None:
        self.fan_out = fan_out
        self.size = _count_nodes(fan_out, height + 1, num_leaves)
        self.addresses = [
            np.array(
                [
                    self._address(level, i, height + 1, num_leaves)
                    for i in range(-(-num_leaves // fan_out**level))
                ]
            )
            for level in range(height + 1)
        ]

    def build(self, leaf_digests: bytes) -> bytes:
        """Return the block's packed digests, root first. Each parent is the SHA-256 of its hex-encoded children."""
        nodes = np.empty((self.size, DIGEST_BYTES), np.uint8)
        stride = self.fan_out * _HEX_DIGITS
        nodes[self.addresses[0]] = _unpack_digests(leaf_digests)
        for child_addresses, parent_addresses in zip(
            self.addresses, self.addresses[1:]
        ):
            children = hexlify(nodes[child_addresses].tobytes())
            parents = (
                hashlib.sha256(children[i : i + stride]).digest()
                for i in range(0, len(children), stride)
            )
            nodes[parent_addresses] = _unpack_digests(b"".join(parents))
        return nodes.tobytes()

    def siblings(self, block: bytes, index: int) -> list[tuple[str, str]]:
        """Return the hex-encoded left and right sibling digests at each level of a leaf-to-root path."""
        nodes, path = _unpack_digests(block), []
        for level_addresses in self.addresses[:-1]:
            index, position = divmod(index, self.fan_out)
            group_hex = (
                nodes[
                    level_addresses[index * self.fan_out : (index + 1) * self.fan_out]
                ]
                .tobytes()
                .hex()
            )
            path.append(
                (
                    group_hex[: position * _HEX_DIGITS],
                    group_hex[(position + 1) * _HEX_DIGITS :],
                )
            )
        return path

    def _address(self, level: int, index: int, num_levels: int, num_leaves: int) -> int:
        if num_levels == 1:
            return 0
        lower_levels = num_levels // 2
        top_leaves = -(-num_leaves // self.fan_out**lower_levels)
        if level >= lower_levels:
            return self._address(
                level - lower_levels, index, num_levels - lower_levels, top_leaves
            )
        leaf_span = self.fan_out ** (lower_levels - 1)
        subtree, local_index = divmod(index, leaf_span // self.fan_out**level)
        start = _count_nodes(
            self.fan_out, num_levels - lower_levels, top_leaves
        ) + subtree * _count_nodes(self.fan_out, lower_levels, leaf_span)
        return start + self._address(
            level,
            local_index,
            lower_levels,
            min(leaf_span, num_leaves - subtree * leaf_span),
        )


def _count_nodes(fan_out: int, num_levels: int, num_leaves: int) -> int:
    return sum(-(-num_leaves // fan_out**level) for level in range(num_levels))


def _unpack_digests(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, np.uint8).reshape(-1, DIGEST_BYTES)
