from types import FunctionType, ModuleType
from unittest.mock import patch

import pytest
from pyspark.cloudpickle import Pickler


@pytest.fixture(scope="package", autouse=True)
def executors_without_the_library():
    """Refuse to send a task anything that it would have to import from the rest of the library."""
    reduce = Pickler.reducer_override

    def checked(pickler, value):
        if isinstance(value, FunctionType | type | ModuleType):
            name = (
                value.__name__
                if isinstance(value, ModuleType)
                else f"{value.__module__}.{value.__qualname__}"
            )
            assert (
                not name.startswith("starmart.")
                or name.startswith("starmart.llm.")
                or "<locals>" in name
            )
        return reduce(pickler, value)

    with patch.object(Pickler, "reducer_override", checked):
        yield
