"""Entry point for ``python -m gavelcast`` and ``spark-submit``."""

from gavelcast.cli import main

if __name__ == "__main__":
    main()
