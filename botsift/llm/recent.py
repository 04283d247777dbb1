"""Results kept per Python worker for values that come again, such as words."""

from __future__ import annotations


class Recent(dict):
    """A dictionary that computes what it lacks and forgets what hasn't been asked for lately.

    Entries are kept in two generations. When the younger has grown to ``megabytes``,
    it becomes the older, and what the older one held without being asked for is gone.
    So frequent keys stay, and a worker never holds more than about twice that size.

    Workers go from one step to the next. The first value that another dictionary
    computes empties the one in use before, so that finished steps hold no memory.
    """

    in_use: Recent | None = None

    #: Rough size of an entry besides its key's characters, in bytes.
    ENTRY = 200

    def __init__(self, compute, megabytes: int):
        super().__init__()
        self.compute, self.limit, self.older, self.held = compute, megabytes * 1_000_000, {}, 0

    def __missing__(self, key):
        if Recent.in_use is not self:
            if Recent.in_use is not None:
                Recent.in_use.forget()
            Recent.in_use = self
        value = self.older.get(key)
        if value is None:
            value = self.compute(key)
        self.held += len(key) + self.ENTRY
        if self.held > self.limit:
            self.older = {}  # gone before the copy is made
            self.older, self.held = dict(self), 0
            self.clear()
        self[key] = value
        return value

    def forget(self) -> None:
        self.clear()
        self.older, self.held = {}, 0
