"""Fault injection that fails jobs immediately before and after a commit."""

from tillwater.sources.files import Journal

_ORIGINAL_WRITE = Journal.write
_FAILURE_MESSAGE = "stopped on purpose"


class FaultInjector:
    """Injects failures only into jobs started through ``run``, each scoped to its own lakehouse."""

    def __init__(self, monkeypatch):
        self.places = {}
        monkeypatch.setattr(Journal, "write", lambda *args: self._write(*args))

    def run(self, lake, job):
        """Retry a job to completion, failing it before and after its first commit to each table.

        Returns the number of injected failures.
        """
        root = str(lake.root)
        self.places[root] = set()
        while True:
            try:
                job()
                return len(self.places.pop(root))
            except Exception as error:
                if _FAILURE_MESSAGE not in str(error):
                    raise

    def _write(self, journal, version, record):
        self._stop_once(str(journal.folder), "before")
        _ORIGINAL_WRITE(journal, version, record)
        self._stop_once(str(journal.folder), "after")

    def _stop_once(self, folder, phase):
        for root, injected_faults in list(self.places.items()):
            if folder.startswith(root) and (folder, phase) not in injected_faults:
                injected_faults.add((folder, phase))
                raise OSError(_FAILURE_MESSAGE)
