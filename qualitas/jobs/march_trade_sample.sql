-- Rows of the March sample query; dt compared as text.
select trade_id, amount, fee from trade_flow where dt between '20240301' and '20240331'
