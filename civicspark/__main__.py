from civicspark.cli import main

raise SystemExit(main())
