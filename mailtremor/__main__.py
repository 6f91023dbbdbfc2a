from mailtremor.cli import main

main()
