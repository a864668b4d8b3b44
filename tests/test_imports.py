import importlib
import pkgutil

import lakeops


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages(lakeops.__path__, "lakeops.")]
    for name in names:
        importlib.import_module(name)
    assert "lakeops.operators.versioned" in names and "lakeops.streaming.event_streams" in names
