"""The edge-case corpus, written once and shared by all corpus tests."""

import pytest
