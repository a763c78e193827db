SELECT * FROM courier_ledger
