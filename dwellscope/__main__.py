"""Entry point for ``python -m dwellscope`` and ``spark-submit``."""

from dwellscope.cli import main

if __name__ == "__main__":
    main()
