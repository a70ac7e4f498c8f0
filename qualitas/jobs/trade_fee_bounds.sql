-- Per-trade fee bounds from the formulas x*0.001 and x*0.01 with x = amount.
select trade_id, amount, amount * 0.001 as lower, amount * 0.01 as upper from trade_flow
