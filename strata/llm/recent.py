"""A bounded memory of results for keys that follow a steep frequency law, such as words."""

from __future__ import annotations


class Recent(dict):
    """A dict that keeps between `size` and twice `size` of the keys met last.

    When it is full it becomes the older half and starts anew; keys found in the older half
    move back. Reading a key with `get` costs no more than in any dict.
    """

    def __init__(self, size: int):
        super().__init__()
        self.size, self.older = size, {}

    def find(self, key):
        """The value of a key that `get` missed, or None."""
        value = self.older.get(key)
        return None if value is None else self.put(key, value)

    def put(self, key, value):
        if len(self) >= self.size:
            self.older = dict(self)
            self.clear()
        self[key] = value
        return value
