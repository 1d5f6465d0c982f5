"""``python -m dosetally PATH`` compares the three rule sets on the exports at ``PATH``."""

from dosetally.cli import compare

if __name__ == "__main__":
    compare()
