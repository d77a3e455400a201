"""Models that a Python worker keeps between tasks, for as long as they are used.

Spark reuses its Python workers, so whatever one job leaves in them adds to the
memory of the next. A model that the current task hasn't used goes as soon as
the worker needs the room for something else.
"""

from collections.abc import Callable
from typing import Any

from pyspark import TaskContext

_models: dict[tuple, list] = {}


def current_task() -> int | None:
    context = TaskContext.get()
    return context.taskAttemptId() if context else None


def drop_idle_models() -> None:
    """Frees the models that only earlier tasks have used."""
    task = current_task()
    for key in [key for key, (_, last) in _models.items() if last != task]:
        del _models[key]


def kept_model(make: Callable, *parts) -> Any:
    """``make(*parts)``, made once and then kept. Models of earlier tasks go first."""
    key = (make, parts)
    if key not in _models:
        drop_idle_models()
        _models[key] = [make(*parts), None]
    _models[key][1] = current_task()
    return _models[key][0]
