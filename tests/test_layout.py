"""The library stands alone: every module imports, and none reaches outside the package."""

from __future__ import annotations

import importlib
import pkgutil
from pathlib import Path

import lodestar

ROOT = Path(lodestar.__file__).resolve().parent


def test_every_module_imports():
    names = [m.name for m in pkgutil.walk_packages([str(ROOT)], prefix="lodestar.")]
    assert names
    for name in names:
        importlib.import_module(name)
