import tracemalloc
from collections.abc import Callable


def measure_peak_memory[T](func: Callable[[], T]) -> tuple[T, int]:
    """Call `func` and return its result and its peak Python and NumPy memory usage in bytes."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
