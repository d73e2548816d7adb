from post_analytics.cli import main

main()
