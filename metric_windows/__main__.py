from metric_windows.cli import main

main()
