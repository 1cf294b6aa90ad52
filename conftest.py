"""Makes the shared fixtures available to every test."""

pytest_plugins = ["tests.support.fixtures"]
