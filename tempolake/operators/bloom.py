"""A Bloom filter stored as a table of 64-bit slots, built by aggregation and then broadcast.

It is implemented as SQL expressions so that views can use it too.
"""

from collections.abc import Sequence

# The false positive rate is about 0.5% until the number of slots reaches MAX_SLOTS.
KEYS_PER_SLOT = 4
MIN_SLOTS, MAX_SLOTS = 1 << 16, 1 << 21
SLOT, BITS = "_filter_slot", "_filter_bits"

_BIT_SHIFTS = (40, 46, 52, 58)


class BloomFilter:
    """A Bloom filter sized for about `size` distinct values of the SQL expressions `keys`.

    Build the filter table by grouping those values by `slot` and aggregating `bits`. `passes` is
    the join condition for probing that table.
    """

    def __init__(self, keys: Sequence[str], size: int):
        key_hash = f"xxhash64({', '.join(keys)})"
        slot = (
            f"pmod({key_hash}, {min(max(size // KEYS_PER_SLOT, MIN_SLOTS), MAX_SLOTS)})"
        )
        bit_positions = [
            f"int(shiftright({key_hash}, {shift}) & 63)" for shift in _BIT_SHIFTS
        ]
        bitmask = " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
        self.slot = f"{slot} AS {SLOT}"
        self.bits = f"bit_or({bitmask}) AS {BITS}"
        self.passes = f"{slot} = {SLOT} AND (({bitmask}) & ~{BITS}) = 0"
