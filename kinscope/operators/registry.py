"""Registry of named components that users can plug into a job."""

from typing import Generic, TypeVar

Part = TypeVar("Part")


class Registry(Generic[Part]):
    """A mapping of names to components that rejects unknown names and conflicting registrations."""

    def __init__(self, kind: str, **built_in: Part):
        self._kind = kind
        self._parts = dict(built_in)

    def register(self, name: str, component: Part) -> None:
        """Register a component under ``name``. Repeating the same registration is a no-op."""
        if self._parts.setdefault(name, component) != component:
            raise ValueError(f"another {self._kind} is already registered as {name!r}")

    def names(self) -> list[str]:
        return sorted(self._parts)

    def require(self, name: str) -> Part:
        """Return the component registered as ``name``, or raise a ``ValueError`` listing the valid names."""
        if name not in self._parts:
            raise ValueError(
                f"unknown {self._kind} {name!r}; choose from {self.names()}"
            )
        return self._parts[name]
