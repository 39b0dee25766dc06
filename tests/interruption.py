"""A fault-injecting store for testing recovery after a job restart."""

from cytotally.sources.store import Store


class Interrupted(Exception):
    pass


class InterruptedStore(Store):
    """A store that allows `after` writes to `dataset`, then fails only the next one with `Interrupted`."""

    def __init__(self, store: Store, dataset, after: int = 0):
        super().__init__(store.spark, store.root, min_buckets=store.min_buckets)
        self._target, self._remaining = dataset, after

    def _new_path(self, dataset, *args) -> str:
        if dataset.name == self._target.name:
            self._remaining -= 1
            if self._remaining == -1:
                raise Interrupted
        return super()._new_path(dataset, *args)
